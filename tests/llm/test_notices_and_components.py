"""Licence notices, whitened embeddings and repaired conversations against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np

from tablemend.llm.conversation_repair import OpenEdits, repair_conversations, summarise_repairs
from tablemend.llm.license_notices import ERRORS, NOTICES, PHRASES, NoticeFinder, find_licenses
from tablemend.llm.whitening import whiten


def plain_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), {x for _, x in places}


def test_phrases_match_a_plain_search_and_stay(spark, texts):
    # Notices made up for the test stand in, between and at the ends of its texts.
    notices = ["Under the MIT\nLicense", "under CC BY-NC, by nc CC-BY-NC 4.0", "(Apache License, Version 2.0)",
               "é under the mit license", "punder the MIT license", "Apache License Version 20", "cc by nc by nc"]
    rows = [(i, f"{notices[i % 7]} {text or ''}\n{notices[i * i % 7]}" if i % 3 else text)
            for i, (_, text) in enumerate(texts)]
    docs = spark.createDataFrame([(*row, 0.5) for row in rows], "doc_id long, text string, score double")
    found = {r.doc_id: r for r in find_licenses(docs, ["doc_id"]).collect()}
    for doc, text in rows:
        n_words, n_base, first, last, labels = plain_phrases(text)
        r = found[doc]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n_words, n_base, first, last)
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(","))
        assert r.score == 1 or not n_base
    assert find_licenses(docs.limit(0), ["doc_id"]).isEmpty()


def test_notices_with_any_few_errors_are_found():
    finder, rng = NoticeFinder(NOTICES), random.Random(3)
    for notice, label in NOTICES.items():
        for _ in range(20):
            # Only long words are mistyped: with another number it would be another notice.
            letters = list(notice)
            within = [i for word in re.finditer(r"\w{5,}", notice) for i in range(*word.span())]
            for at in sorted(rng.sample(within, rng.randint(0, ERRORS)), reverse=True):
                letters[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "z"])
            typed = f"some words {''.join(letters)} and more"
            spans = finder.find(typed)
            assert label in {s.label for s in spans}, typed
            assert all(s.errors <= ERRORS for s in spans)
    assert finder.find("the licence under which the apache tribe of the mountains lived") == []


def test_notices_are_reported_by_their_words(spark):
    text = "Prose. Licensed under the GNU Generl Public License, version 3. End"
    row = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), ["doc_id"]).first()
    assert [tuple(n) for n in row.notices] == [("gpl-3", 1, 9, 1)]
    assert (row.labels, row.base_labels, row.n_base) == ("gpl-3", "", 0) and 0.9 < row.score < 1


def test_whitening_matches_plain_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6)) * 3 + 50).astype(np.float32)
    vectors = np.column_stack([vectors, np.ones(900)])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(901, None, 1), (902, [float("nan")] * 7, 1), (903, [None] + [1.0] * 6, 1), (904, [1.0], 1), (905, [], 1)]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<float>, component int")
    x = np.floor(64 * np.concatenate([vectors, vectors[:5]]).astype(np.float32).astype(float)).astype(int) + 1_000_000
    n, found = len(x), whiten(table.repartition(5), 7).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 7 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    away = n * x.astype(object) - x.sum(0)
    deviations = {i: int((away[i] ** 2).sum()) for i in range(900)}
    assert all(int(d) == deviations[v] for v, d in zip(found.vec_id, found.deviation))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    own = np.stack(found.groupby("component").whitened.apply(np.array).tolist(), 1)
    order = np.argsort(np.concatenate([np.arange(900), np.arange(5)]), kind="stable")
    for k in range(6):
        expected = ((x - x.mean(0)) @ axes[:, -1 - k] / values[-1 - k] ** 0.5)[order]
        assert min(np.abs(own[:, k] - expected).max(), np.abs(own[:, k] + expected).max()) < 1e-6
        assert abs(found[found.component == k + 1].explained.iloc[0] - values[-1 - k] / values.sum()) < 1e-9
    assert not own[:, 6].any()
    assert whiten(table.limit(0)).isEmpty()
    alone = whiten(table.where("vec_id = 7")).collect()
    assert len(alone) == 7 and all(r.whitened == 0 and r.deviation == 0 for r in alone)


def cheapest(turns):
    """The best of all edits, by trying them all: (cost, edits, repaired lines)."""
    best = []
    for edits in itertools.product("KRD", repeat=len(turns)):
        for inserts in itertools.product((0, 1), repeat=len(turns)):
            for end in range(3):
                cost, audit, lines = 5 * (sum(inserts) + end), "", []
                for edit, inserted, (role, text, fault) in zip(edits, inserts, turns):
                    audit += "I" * inserted + edit
                    lines += [("?", "")] * inserted
                    cost += {"K": 0, "R": 1, "D": 2}[edit] + 5 * (fault == "truncated" and edit != "D")
                    cost += 1000 * (edit != "D" and fault in ("blank", "duplicate"))
                    lines += [] if edit == "D" else [("?" if edit == "R" else role, text)]
                lines += [("?", "")] * end
                for i, (role, text) in enumerate(lines):
                    due = "assistant" if i and lines[i - 1][0][:1] == "u" else "user"
                    lines[i] = (due if role == "?" else role, text)
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in lines)):
                    best.append((cost, audit + "I" * end, lines))
    return min(best)


def test_repairs_match_the_best_of_all_edits(spark):
    # Turns made up for the test, with every fault and order of roles.
    rng, rows, expected = random.Random(4), [], {}
    for conversation in range(250):
        turns, number = [], 0
        for _ in range(rng.randint(1, 5)):
            number += rng.choice([1, 1, 3])
            turns.append((number, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
                          rng.choice(["a.", "b!", "c?\n", "d", " ", "e.", "f.", "g."])))
        seen, faulty = set(), []
        for _, role, text in turns:
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else None if text.strip()[-1] in ".!?" else "truncated")
            seen.add((role, text))
            faulty.append((role, text, fault))
        cost, audit, lines = cheapest(faulty)
        pairs = [a[0][0] + b[0][0] for a, b in zip(faulty, faulty[1:])]
        counts = Counter(f for _, _, f in faulty)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
        expected[conversation] = (turns[-1][0] - turns[0][0] + 1 - len(turns), counts["blank"], counts["duplicate"],
                                  counts["truncated"], sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest)
        rows += [(conversation, *turn, "x") for turn in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    found = {r[0]: tuple(r)[1:] for r in summarise_repairs(table).collect()}
    assert found == expected


def test_odd_turns_are_repaired(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."),
            (2, 1, "user", None), (None, 1, "user", "Hi.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits = {r.conv_id: (r.audit, r.gaps) for r in summarise_repairs(table).collect()}
    assert audits == {1: ("DKKD", 0), 2: ("D", 0), None: ("D", 0)}
    assert repair_conversations(table.limit(0)).isEmpty() and summarise_repairs(table.limit(0)).isEmpty()


def test_long_conversations_leave_few_edits_open():
    edits, given = OpenEdits(), 0
    for i in range(20_000):
        given += len(list(edits.add((i,), "ua"[i % 2], "duplicate" if i % 97 == 0 else None)))
        assert i - given < 20
