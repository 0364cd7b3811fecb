"""The jobs on texts against plain versions that look at every row, word or byte."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemend.llm import quality_rules, repeated_passages
from tablemend.llm.bpe_codec import decode_documents, encode_documents
from tablemend.llm.jaccard_join import jaccard_components
from tablemend.llm.language_id import fit_language_models, identify_language
from tablemend.llm.lm_scoring import build_automaton, read_grams, score_texts, walk
from tablemend.llm.quality_rules import host_rates, judge_documents
from tablemend.llm.repeated_passages import number_repeated, remove_repeated
from tablemend.llm.sequence_packing import pack_documents
from tablemend.llm.unigram_counts import count_pieces, count_tokens, piece_scores


def words_of(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize(("width", "percent", "limit"), [(3, 90, 4_000_000), (5, 80, 4_000_000), (3, 80, 300)])
def test_components_match_all_pairs(docs, texts, width, percent, limit):
    sets = []
    for doc, text in texts:
        w = words_of(text)
        sets.append((doc, {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()))
    root = {doc: doc for doc, _ in sets if doc is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, one in sets:
        for b, two in sets:
            if a is not None and b is not None and one and two and 100 * len(one & two) >= percent * len(one | two):
                root[max(find(a), find(b))] = min(find(a), find(b))
    expected = Counter((doc, len(s), None if doc is None else find(doc)) for doc, s in sets)
    assert Counter(map(tuple, jaccard_components(docs, width, percent, limit).collect())) == expected


@pytest.mark.parametrize("bucket_runs", [50_000, 2])
def test_repeated_bytes_match_a_count_of_all_strings(docs, texts, bucket_runs):
    length = 40
    data = [(t or "").encode() for _, t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    expected = Counter()
    for (doc, _), text in zip(texts, data):
        gone = {i + k for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for k in range(length)}
        expected[doc, bytes(b for i, b in enumerate(text) if i not in gone), len(gone)] += 1
    found = Counter((r.doc_id, bytes(r.kept), sum(s.end - s.start for s in r.removed))
                    for r in remove_repeated(docs, length, bucket_runs=bucket_runs).collect())
    assert found == expected


def test_one_of_many_copies_is_compared_with_other_texts(spark, monkeypatch):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(i, text) for i in range(50)] + [(50, text[:200] + "something else " * 2)]
    seen, compared = spark.sparkContext.accumulator(0), repeated_passages._compared

    def counted(length):
        def count(batches):
            for batch in batches:
                seen.add(len(batch))
                yield batch
        inner = compared(length)
        return lambda batches: inner(count(batches))

    monkeypatch.setattr(repeated_passages, "_compared", counted)
    found = remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()
    assert {bytes(r.kept) for r in found} == {b"", b"something else " * 2}
    assert 0 < seen.value < 50


@pytest.mark.parametrize("length", [1, 5, 8, 9, 20, 64, 200])
def test_positions_are_numbered_by_their_strings(length):
    rng = random.Random(length)
    for text in (b"", b"ab" * 150, bytes(rng.choices(b"ab", k=500)), bytes(rng.choices(b"xyz", k=300)) * 2):
        strings = [text[i:i + length] for i in range(len(text) - length + 1)]
        found = number_repeated(np.frombuffer(text, np.uint8), length).tolist()
        seen = Counter(strings)
        assert [n > 0 for n in found] == [seen[s] > 1 for s in strings] + [False] * (len(text) - len(strings))
        pairs = {(s, n) for s, n in zip(strings, found) if n}
        assert len(pairs) == len({s for s, _ in pairs}) == len({n for _, n in pairs})


def test_encoding_and_decoding_match_the_tokenizer(docs, texts, tokenizer_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path)
    coded = [(doc, tokenizer.encode(text or "", add_special_tokens=False).ids) for doc, text in texts]
    expected = Counter((doc, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)) for doc, ids in coded)
    found = decode_documents(encode_documents(docs, tokenizer_path), tokenizer_path).collect()
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded) for r in found) == expected


def test_packing_holds_every_token_once_without_gaps(docs, texts, tokenizer_path):
    pieces = pack_documents(docs, tokenizer_path, width=64, shard_tokens=3000).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 64
    lengths = pieces.groupby("doc_id").length.sum().to_dict()
    coded = encode_documents(docs, tokenizer_path).collect()
    expected = Counter()
    for row in coded:
        expected[row.doc_id] += len(row.ids) // 4 + 1
    expected.pop(None)
    assert lengths == expected


def test_related_documents_are_packed_together_from_anywhere(spark, tokenizer_path):
    # Made-up topics: each has words of its own among common ones, and its documents lie far apart.
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice([f"topic{i % 40}word{rng.randrange(20)}", f"common{rng.randrange(50)}"])
                         for _ in range(40))) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8).checkpoint()
    pieces = pack_documents(docs, tokenizer_path, width=1024, shard_tokens=20_000).toPandas()
    topics = pieces.assign(topic=pieces.doc_id % 40).groupby(["sequence_id", "topic"]).length.sum()
    assert topics.groupby("sequence_id").max().sum() > 0.8 * topics.sum()


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_a_plain_model_of_histories(docs, texts, order):
    apart = F.coalesce(F.col("doc_id") % 7 == 0, F.lit(True))
    read = [(doc, doc is None or doc % 7 == 0, ["start", *words_of(text), None]) for doc, text in texts]
    counts = Counter(tuple(tokens[i:i + n]) for _, held, tokens in read if not held
                     for n in range(1, order + 1) for i in range(len(tokens) - n + 1))
    words = {gram[0]: n for gram, n in counts.items() if len(gram) == 1 and gram != ("start",)}
    total, scale = sum(words.values()), sum(words.values()) + 0.1 * (len(words) + 1)

    def chance(history, word):
        if not history:
            return (words.get(word, 0) + 0.1) / scale
        return (counts[(*history, word)] + 2 * chance(history[1:], word)) / (counts[history] + 2)

    expected = []
    for doc, held, tokens in read:
        score = sum(math.log10(chance(tuple(tokens[max(0, i - order + 1):i]), tokens[i])) for i in range(1, len(tokens)))
        base = sum(math.log10(chance((), t)) for t in tokens[1:])
        expected.append((doc or -1, held, len(tokens) - 1, sum(t in words for t in tokens[1:]), total, base, score))
    found = [(r[0] or -1, *r[1:]) for r in score_texts(docs, apart, order).collect()]
    assert [x[:5] for x in sorted(found)] == [x[:5] for x in sorted(expected)]
    assert np.allclose([x[5:] for x in sorted(found)], [x[5:] for x in sorted(expected)], atol=1e-6)


def test_a_state_fails_to_shorter_histories_until_the_word_has_an_arc():
    # Made-up counts: "a b" is known and "b c" too, but "a b c" is not.
    grams = read_grams([b"a b c"], 3)
    one, two, three = grams.ending
    counts = np.zeros(len(grams.keys), np.int64)
    counts[one], counts[two] = 4, 2
    automaton = build_automaton(grams, counts, 16, 4)
    assert np.isnan(automaton.arc[three]).all() and automaton.shorter[two[1]] == one[1]
    steps = [automaton.arc[two[0]], *(automaton.failure[two[i - 1]] + automaton.arc[two[i]] for i in (1, 2, 3))]
    assert walk(automaton, grams) == pytest.approx([sum(steps)])


def test_token_counts_match_the_best_of_all_segmentations(docs, texts):
    scores = {"▁": -1.0, "▁a": -1.5, "a": -2.0, "ab": -2.2, "b": -2.5, "abc": -9.0, "c": -3.0}

    def best(text):
        if not text:
            return 0.0, 0
        options = [(best(text[:i]), scores[text[i:]]) for i in range(len(text)) if text[i:] in scores]
        return max((s + own, n + 1) for (s, n), own in options)

    words = sorted({b"abc", b"ab", b"aab", b"cab", b"abcab", b"b"})
    assert count_pieces(words, scores) == [best("▁" + w.decode())[1] for w in words]
    vocabulary = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = Counter((doc, len((text or "").encode().split()),
                        sum(count_pieces([w], vocabulary)[0] for w in (text or "").encode().split()))
                       for doc, text in texts)
    assert Counter(map(tuple, count_tokens(docs, vocabulary).collect())) == expected


def test_languages_of_held_out_texts(spark):
    # Made-up words: one language has few letters that the other has.
    rows = [(i, " ".join(("gato", "perro", "casa", "lobo", "pato")[(i * k) % 5] if i % 2 else
                         ("zwick", "schum", "krük", "fünf", "zwölf")[(i * k) % 5] for k in range(1, 30)),
             "south" if i % 2 else "north") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = identify_language(docs, fit_language_models(docs.where("doc_id < 150"))).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found) and len(found) == 202
    assert not any(r.rejected for r in found if r.lang)


def test_every_language_has_a_model_and_none_rejects_nothing(spark):
    # Made-up languages with one document each, in letters of their own.
    rows = [(i, " ".join(chr(0x4E00 + 50 * i + k % 7) * 3 for k in range(400)), f"l{i:02}") for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for sample_bytes in (3_000_000, 400):
        found = identify_language(docs, fit_language_models(docs, sample_bytes)).collect()
        assert all(r.lang_pred == r.lang and not r.rejected for r in found) and len(found) == 16
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert identify_language(unlabelled, fit_language_models(unlabelled)).where("not rejected").count() == 16


def test_documents_of_poor_hosts_are_judged_strictly(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    noisy = " ".join(f"word{i}#" for i in range(60))
    rows = ([(i, "good", prose) for i in range(50)] + [(100, "good", noisy), (101, None, noisy), (102, "good", None)]
            + [(200 + i, "poor", noisy) for i in range(40)] + [(300, "poor", prose)])
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert kept == {*range(50), 100, 101, 300}
    assert host_rates(judged.limit(0), "source").isEmpty()


def test_quality_features_match_a_plain_count(spark, texts):
    # Made-up junk beside the shared texts: repeated lines and words, and symbols.
    junk = ["a b c a b c\n\na b\na b\n a b", "# * | <> " * 30, "one two three " * 40, "x y\r\nx y\r\n z", "é# " * 70]
    rows = [*[text for _, text in texts], *junk]
    expected = {}
    for i, text in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = len({k + d for k, w in enumerate(windows) if seen[w] > 1 for d in range(3)})
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                       len(lines) - len(set(lines)), repeated, len(words) < 50 or 100 * repeated > 50 * len(words))
    judged = judge_documents(spark.createDataFrame([(i, "host", t) for i, t in enumerate(rows)],
                                                   "doc_id long, source string, text string"))
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
             for r in judged.collect()}
    assert found == expected
    assert not judged.where("kept and base_failed").count()


def test_hosts_are_held_against_each_other_and_junk_fails_on_any(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    noisy = " ".join(f"word{i}#" for i in range(60))
    # Made-up junk: runs of symbols, and a menu.
    junk = [" ".join(f"word{i}###" for i in range(60)), " | ".join(f"word{i}" for i in range(60))]
    rows = [(i, f"host{i % 10}", prose) for i in range(1000)]
    rows += [(1000 + i, "worse", noisy if i < 6 else prose) for i in range(100)]
    rows += [(2000, "host0", junk[0]), (2001, "host1", junk[1]), (2002, "host2", noisy)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == {*range(1000, 1006), 2000, 2001}


@pytest.mark.parametrize(("hosts", "shuffled"), [(10, False), (2, True)])
def test_texts_stay_in_place_unless_there_are_very_many_hosts(spark, monkeypatch, hosts, shuffled):
    monkeypatch.setattr(quality_rules, "BROADCAST_HOSTS", hosts)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # the size of the rates can't be told from the plan
    try:
        rows = [(i, f"host{i % 5}" if i else None, " ".join(f"word{k}" for k in range(60))) for i in range(20)]
        judged = judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string"))
        plan = judged._jdf.queryExecution().executedPlan().toString()
        assert ("Exchange hashpartitioning" in plan) == shuffled
        assert {r.doc_id for r in judged.where("kept").collect()} == set(range(20))
    finally:
        spark.conf.set(key, before)


def test_empty_tables_give_empty_results(docs, tokenizer_path):
    none = docs.where("doc_id = -5")
    apart = F.lit(False)
    for result in (jaccard_components(none), remove_repeated(none), encode_documents(none, tokenizer_path),
                   pack_documents(none, tokenizer_path), score_texts(none, apart), judge_documents(none),
                   count_tokens(none, {"a": -1.0}), identify_language(none, fit_language_models(none))):
        assert result.isEmpty()
