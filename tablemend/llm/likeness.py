"""Dealing documents into blocks of related ones, whatever their order in the table.

Documents are told apart by the words they hold, weighted by how rare each is in the whole
corpus. A tree fitted to a sample halves the corpus again and again along the direction in which
documents differ most, and every document is sent down that tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.llm.text_arrays import map_texts, mix, text_slices, word_hashes
from tablemend.llm.word_blocks import PACKED, pack_texts, packed_batch

#: Words are numbered by a hash, so that tables of them have a fixed size.
TERMS = 1 << 18
DIMENSIONS = 128
#: Documents that the tree is fitted to: so many for each block, but no fewer than the second.
SAMPLE = (16, 4096)


def word_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word in order, and each text's first word."""
    words, first = word_hashes(texts)
    return (words & np.uint64(TERMS - 1)).astype(np.int64), first


def _distinct(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count for each distinct term of each text."""
    terms, first = word_terms(texts)
    keys, counts = np.unique(np.repeat(np.arange(len(texts)), np.diff(first)) * TERMS + terms, return_counts=True)
    return keys // TERMS, keys % TERMS, counts


def term_weights(docs: DataFrame, documents: int) -> np.ndarray:
    """How telling each term is, by the number of all documents that hold it (BM25's IDF)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(TERMS, np.int64)
        for _, texts in text_slices(batches):
            held += np.bincount(_distinct(texts)[1], minlength=TERMS)
        found = np.flatnonzero(held)
        yield pa.record_batch([pa.array(found), pa.array(held[found])], ["term", "n"])

    rows = (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())  # TERMS rows at most
    held = np.zeros(TERMS)
    held[rows["term"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    return np.log1p((documents - held + 0.5) / (held + 0.5)).astype(np.float32)


def sketches(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """A unit vector for each text, near those of texts with the same telling words; 0 without words."""
    owner, term, count = _distinct(texts)
    code = mix(term.astype(np.uint64) + np.uint64(1))
    value = weights[term] * (1 + np.log(count)) * np.where(code >> np.uint64(63), 1, -1)
    at = owner * DIMENSIONS + (code % np.uint64(DIMENSIONS)).astype(np.int64)
    out = np.bincount(at, value, len(texts) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class LikenessTree:
    """Inner nodes compare a direction with a bound; leaves have their first block and how many."""

    directions: np.ndarray
    bounds: np.ndarray
    children: np.ndarray
    first: np.ndarray
    spread: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64)
        moving = np.flatnonzero(self.children[at, 0])
        while len(moving):
            node = at[moving]
            side = np.einsum("ij,ij->i", vectors[moving], self.directions[node]) > self.bounds[node]
            at[moving] = self.children[node, side.astype(np.int64)]
            moving = moving[self.children[at[moving], 0] > 0]
        return at


def _halved(vectors: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Direction and bound that part vectors into two groups; None if they are all alike."""
    apart = vectors - vectors.mean(0)
    direction = apart[np.einsum("ij,ij->i", apart, apart).argmax()]
    for _ in range(10):
        direction = apart.T @ (apart @ direction)
        direction /= max(np.linalg.norm(direction), 1e-12)
    bound = float(vectors.mean(0) @ direction)
    for _ in range(5):
        side = vectors @ direction > bound
        if side.all() or not side.any():
            break
        one, two = vectors[side].mean(0), vectors[~side].mean(0)
        direction, bound = one - two, float((one + two) @ (one - two) / 2)
    along = vectors @ direction
    if np.ptp(along) < 1e-5:
        return None
    share = sizes[along > bound].sum() / sizes.sum()
    if not 0.1 < share < 0.9:
        order = np.argsort(along)
        middle = np.searchsorted(np.cumsum(sizes[order]), sizes.sum() / 2)
        bound = float(along[order[min(middle, len(order) - 1)]])
        if bound >= along.max() - 1e-6:  # many equal ones at the end
            bound = float((along[along < bound - 1e-6].max() + bound) / 2)
        else:
            bound = float((along[along > bound + 1e-6].min() + bound) / 2)
    return direction, bound


def fit_tree(vectors: np.ndarray, sizes: np.ndarray, blocks: int) -> LikenessTree:
    """Halve sampled documents until a part fits a block, and number the blocks in that order.

    Documents that are all alike can fill several blocks.
    """
    directions, bounds, children, first, spread = [], [], [], [], []
    share, before = sizes.sum() / blocks, 0.0
    waiting = [(np.arange(len(vectors)), None)]
    while waiting:
        rows, parent = waiting.pop()
        node, size = len(bounds), sizes[rows].sum()
        if parent is not None:
            children[parent[0]][parent[1]] = node
        cut = _halved(vectors[rows], sizes[rows]) if size > share and len(rows) > 1 else None
        directions.append(cut[0] if cut else np.zeros(vectors.shape[1])), bounds.append(cut[1] if cut else 0.0)
        children.append([0, 0]), first.append(min(int(before / share), blocks - 1))
        spread.append(min(max(1, round(size / share)), blocks - first[-1]))
        if cut:
            side = vectors[rows] @ cut[0] > cut[1]
            waiting += [(rows[side], (node, 1)), (rows[~side], (node, 0))]
        else:
            before += size
    return LikenessTree(np.array(directions, np.float32), np.array(bounds, np.float32), np.array(children),
                        np.array(first), np.array(spread))


def related_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, np.ndarray]:
    """Deal documents into blocks of about ``block_bytes`` of text, related ones together.

    Returns the texts packed by block, and the weights of all terms. Texts without words go to any block, and so do copies of one text to the
    blocks they fill. Only the sizes and bounds of blocks are drawn from a sample, as in a sort.
    """
    spark = docs.sparkSession
    total = docs.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(1, -(-(total["bytes"] or 0) // block_bytes))
    weights = term_weights(docs, total["n"])
    shared = spark.sparkContext.broadcast(weights)
    row = F.xxhash64(F.monotonically_increasing_id())
    rate = max(SAMPLE[0] * blocks, SAMPLE[1]) / max(total["n"], 1)
    sample = map_texts(docs.where("octet_length(text) > 0").where(F.pmod(row, F.lit(1 << 20)) < rate * (1 << 20)), [],
                       lambda texts: [[v.tobytes() for v in sketches(texts, shared.value)], [len(t) for t in texts]],
                       "vector binary, size long").toPandas()
    vectors = np.frombuffer(b"".join(sample["vector"]), np.float32).reshape(-1, DIMENSIONS)
    tree = spark.sparkContext.broadcast(
        fit_tree(vectors, sample["size"].to_numpy(np.float64), blocks) if len(vectors) else None)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            any_ = rows.column("row").to_numpy().view(np.uint64)
            block = (any_ % np.uint64(blocks)).astype(np.int64)
            if tree.value and texts:
                found = sketches(texts, shared.value)
                leaf, worded = tree.value.leaves(found), found.any(1)
                own = tree.value.first[leaf] + (any_ % tree.value.spread[leaf].astype(np.uint64)).astype(np.int64)
                block = np.where(worded, own, block)
            ids, order = rows.column("doc_id").to_pylist(), np.argsort(block, kind="stable")
            parts = np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []
            yield packed_batch([pack_texts(int(block[part[0]]), [ids[i] for i in part], [texts[i] for i in part])
                                for part in parts])

    dealt = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), row.alias("row"))
             .mapInArrow(deal, PACKED))
    return dealt, weights
