"""Scoring texts with a word n-gram model, as a weighted automaton with failure arcs.

Each n-gram of the training texts that is shorter than the model's order is a state: the history
it stands for. A state has an arc for every word that follows it there, weighted with the word's
smoothed log-probability, and a failure arc, which drops the history's first word and carries the
weight that smoothing leaves for words not seen after it. A text is read once from left to right:
each word takes its arc, after as many failure arcs as it needs, and the weights add up.

The automaton is as large as the corpus is rich and never lies in one place: texts are packed into
blocks, and each block gets the states and arcs that its own texts can reach. Blocks have a fixed
size in bytes, so neither a block nor its share of the automaton grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.llm.language_id import held_out
from tablemend.llm.text_arrays import from_planes, mix, text_slices, to_planes, word_hashes
from tablemend.llm.word_blocks import squeeze, unsqueeze

#: Words of an n-gram at most, so one less in the longest history.
ORDER = 3
#: How many occurrences of a history its words' shorter histories count for among those with it.
PRIOR = 2.0
ADDED = 0.1
BLOCK_BYTES = 4 << 20
_BLOCK = "block long, ids array<long>, apart array<boolean>, sizes array<long>, texts binary"
_ASKED = "block long, bucket long, size long, keys binary, counts binary"
_ANSWER = "block long, bucket long, size long, counts binary, known long, tokens long"
_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
           "base_score double, score double")
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


class Grams(NamedTuple):
    """The n-grams of some texts. A text ends with an end token.

    ``keys`` are the sorted hashes of all distinct ones. ``ending[n - 1]`` holds, for every token, the
    place in ``keys`` of the n-gram that ends with it, and ``firsts`` each text's first token.
    """
    keys: np.ndarray
    ending: np.ndarray
    firsts: np.ndarray


def read_grams(texts: list[bytes], order: int) -> Grams:
    words, first = word_hashes(texts)
    ends = first[1:] + np.arange(len(texts))
    tokens = np.full(len(words) + len(texts), _END)
    tokens[np.delete(np.arange(len(tokens)), ends)] = words
    firsts = np.concatenate([[0], ends[:-1] + 1])
    # Words have even hashes. Longer n-grams end in one fixed byte, which leaves 56 bits to tell them
    # apart and compresses well; most of what is shuffled are such hashes.
    found, longer = [tokens & ~np.uint64(1)], tokens
    for n in range(1, order):
        # A start for each length, since no text's first word ends a longer n-gram than that with the start.
        start = _START + np.uint64(n)
        history = np.concatenate([[start], longer[:-1]])
        history[firsts] = start
        longer = mix(history * np.uint64(0x9E3779B97F4A7C15) + tokens)
        found.append(longer & ~np.uint64(255) | np.uint64(1))
    keys, at = np.unique(np.concatenate(found), return_inverse=True)
    return Grams(keys, at.reshape(order, -1), firsts)


class Automaton(NamedTuple):
    """States and arcs by the place of their n-gram in ``Grams.keys``.

    ``arc`` is the weight of the arc that reads an n-gram's last word after its other words, NaN if
    there is none. ``failure`` is the weight of the failure arc of an n-gram as a state, and ``shorter``
    the state it leads to.
    """
    arc: np.ndarray
    failure: np.ndarray
    shorter: np.ndarray


def build_automaton(grams: Grams, counts: np.ndarray, total: int, distinct: int) -> Automaton:
    """The part of the automaton that the texts of ``grams`` can reach, from the training counts."""
    words = grams.ending[0]
    chance, shorter = np.zeros(len(counts)), np.zeros(len(counts), np.int64)
    chance[words] = (counts[words] + ADDED) / (total + ADDED * (distinct + 1))
    seen = counts > 0
    seen[words] = True  # each word can be read without history
    # A text's first word follows its start, which is as frequent as the end.
    start = words[np.append(grams.firsts[1:], len(words)) - 1]
    for less, more in zip(grams.ending[:-1], grams.ending[1:]):
        history = np.concatenate([[0], less[:-1]])
        history[grams.firsts] = start
        chance[more] = (counts[more] + PRIOR * chance[less]) / (counts[history] + PRIOR)
        shorter[more] = less
    return Automaton(np.where(seen, np.log10(chance), np.nan), np.log10(PRIOR / (counts + PRIOR)), shorter)


def walk(automaton: Automaton, grams: Grams) -> list[float]:
    """Read each text from left to right and add up the weights of the arcs taken."""
    arc, failure, shorter = map(memoryview, automaton)
    longest, scores = len(grams.ending) - 1, []
    for first, last in zip(grams.firsts, [*grams.firsts[1:], grams.ending.shape[1]]):
        # The start has the end's counts, and so its failure arc.
        score, state, length = 0.0, int(grams.ending[0][last - 1]), min(1, longest)
        for begin in range(first, last, 10_000):
            for arcs in grams.ending[:, begin:min(last, begin + 10_000)].T.tolist():
                weight = arc[arcs[length]]
                while weight != weight:
                    score += failure[state]
                    state, length = shorter[state], length - 1
                    weight = arc[arcs[length]]
                score += weight
                length = min(length + 1, longest)
                state = arcs[length - 1]
        scores.append(score)
    return scores


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring texts in blocks of about ``BLOCK_BYTES``, compressed many at a time."""
    block, size = TaskContext.get().partitionId() << 33, 0
    for rows, texts in text_slices(batches, limit=1 << 20):
        if size > BLOCK_BYTES:
            block, size = block + 1, 0
        size += sum(map(len, texts))
        yield pa.record_batch([pa.array([block], pa.int64()), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                               pa.array([rows.column("apart").to_pylist()], pa.list_(pa.bool_())),
                               pa.array([list(map(len, texts))], pa.list_(pa.int64())),
                               pa.array([squeeze(b"".join(texts))], pa.binary())],
                              ["block", "ids", "apart", "sizes", "texts"])


def _texts(block: pa.Table) -> list[bytes]:
    texts = []
    for sizes, packed in zip(block.column("sizes").to_pylist(), block.column("texts").to_pylist()):
        ends = np.cumsum(sizes).tolist()
        data = unsqueeze(packed, ends[-1])
        texts += [data[end - size:end] for end, size in zip(ends, sizes)]
    return texts


def _flat(block: pa.Table, column: str) -> pa.Array:
    return pa.concat_arrays([chunk.flatten() for chunk in block.column(column).chunks])


def _counted(order: int, buckets: int):
    """A block's n-grams with their counts in its training texts, packed by bucket."""
    def run(block: pa.Table) -> pa.Table:
        grams = read_grams(_texts(block), order)
        tokens = grams.ending.shape[1]
        learnt = np.repeat(~_flat(block, "apart").to_numpy(zero_copy_only=False), np.diff([*grams.firsts, tokens]))
        counts = np.bincount(grams.ending[:, learnt].ravel(), minlength=len(grams.keys)).astype("<u4")
        cuts = np.searchsorted(grams.keys >> np.uint64(32), (np.arange(buckets + 1) << 32) // buckets)
        rows = [(bucket, b - a, squeeze(to_planes(grams.keys[a:b])), squeeze(to_planes(counts[a:b])))
                for bucket, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if a < b]
        numbers, sizes, keys, packed = zip(*rows)
        return pa.table([pa.array([block.column("block")[0].as_py()] * len(rows), pa.int64()), pa.array(numbers, pa.int64()),
                         pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(packed, pa.binary())],
                        ["block", "bucket", "size", "keys", "counts"])
    return run


def _summed(asked: pa.Table) -> pa.Table:
    """Give every block the counts of all blocks for its n-grams of a bucket, in the order it sent them.

    The first row also has the bucket's known words and their occurrences.
    """
    sizes = asked.column("size").to_pylist()
    keys = np.concatenate([from_planes(unsqueeze(k.as_py(), 8 * n), "<u8") for k, n in zip(asked.column("keys"), sizes)])
    own = np.concatenate([from_planes(unsqueeze(c.as_py(), 4 * n), "<u4") for c, n in zip(asked.column("counts"), sizes)])
    keys, at = np.unique(keys, return_inverse=True)
    counts = np.bincount(at, own, len(keys)).astype("<i8")
    words = counts[keys & np.uint64(1) == 0]
    ends = np.cumsum(sizes).tolist()
    others = [0] * (len(sizes) - 1)
    return pa.table([asked.column("block"), asked.column("bucket"), asked.column("size"),
                     pa.array([squeeze(to_planes(counts[at[end - n:end]])) for end, n in zip(ends, sizes)], pa.binary()),
                     pa.array([int((words > 0).sum()), *others], pa.int64()), pa.array([int(words.sum()), *others], pa.int64())],
                    ["block", "bucket", "size", "counts", "known", "tokens"])


def _scored(order: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        total, distinct = (answers.column("totals")[0][c].as_py() for c in ("tokens", "known"))
        grams = read_grams(_texts(block), order)
        parts = sorted(zip(*(answers.column(c).to_pylist() for c in ("bucket", "size", "counts"))))
        counts = np.concatenate([from_planes(unsqueeze(packed, 8 * size), "<i8") for _, size, packed in parts])
        automaton = build_automaton(grams, counts, total, distinct)
        words = grams.ending[0]
        base, known = (np.add.reduceat(x, grams.firsts) for x in (automaton.arc[words], (counts[words] > 0).astype(np.int64)))
        return pa.table([_flat(block, "ids"), _flat(block, "apart"), pa.array(np.diff([*grams.firsts, len(words)]), pa.int64()),
                         pa.array(known), pa.array(np.full(len(known), total), pa.int64()), pa.array(base),
                         pa.array(walk(automaton, grams), pa.float64())],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, apart: Column, order: int = ORDER) -> DataFrame:
    """Log10 probabilities of all whole texts, by a model of those that aren't held ``apart``.

    ``docs`` has ``doc_id`` and ``text``. Words are lower-cased (A-Z only), and each text ends
    with one more token. Returns for each row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens that occur in training texts), ``train_tokens``, ``base_score`` (each token by its
    own frequency) and ``score`` (each token given up to ``order - 1`` before it).

    NULL and empty texts have the end token only. Repeated rows are learnt and scored each,
    other columns are ignored, and an empty table gives an empty result.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), apart.alias("apart"),
                          F.col("text").cast("binary").alias("text"))
              .mapInArrow(_packed, _BLOCK).repartition(count, "block"))
    answers = (blocks.groupBy("block").applyInArrow(_counted(order, count), _ASKED)
               .groupBy("bucket").applyInArrow(_summed, _ANSWER))
    totals = answers.agg(F.struct(F.sum("tokens").alias("tokens"), F.sum("known").alias("known")))
    answers = answers.select("block", "bucket", "size", "counts", totals.scalar().alias("totals"))
    return (blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scored(order), _SCORES))


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents of a folder, by a model of nine tenths of them."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out(10))
