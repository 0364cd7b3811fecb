"""Packing documents into fixed-length training sequences next to related ones.

Related documents of the whole corpus are first brought together in shards. Within a shard, an
inverted index of words finds the unused documents that are lexically closest (BM25) to a seed
document, and these fill up its sequence. How rare a word is counts over all documents. A
document that doesn't fit is cut, so that no room is lost.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablemend.llm.bpe_codec import encode_words, join_ids, read_definition
from tablemend.llm.likeness import TERMS, related_blocks, word_terms
from tablemend.llm.word_blocks import with_word_values

SHARD_TOKENS = 1_000_000
#: Bytes of text for each token, about; shards are dealt before texts are encoded.
TOKEN_BYTES = 3
QUERY_TERMS = 16
LEAST_SEQUENCE = 256
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long")


class LexicalIndex:
    """BM25 over the words of a shard's documents, for queries by the rarest words of one.

    ``documents`` has each one's words as term numbers, and ``idf`` the weights of all terms.
    """

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, k1: float = 1.2, b: float = 0.75):
        terms, owners, counts = [], [], []
        for i, words in enumerate(documents):
            own, n = np.unique(words, return_counts=True)
            terms.append(own), counts.append(n), owners.append(np.full(len(own), i, np.int32))
        self._of, self._idf = terms, idf
        term, owner, count = (np.concatenate(x) for x in (terms, owners, counts))
        order = np.argsort(term, kind="stable")
        term, self._owners, count = term[order], owner[order], count[order]
        self._from = np.searchsorted(term, np.arange(TERMS + 1))
        sizes = np.array([len(x) for x in documents])
        scale = k1 * (1 - b + b * sizes / max(sizes.mean(), 1))
        self._weights = idf[term] * count * (k1 + 1) / (count + scale[self._owners])

    def neighbours(self, document: int) -> np.ndarray:
        """Documents that share rare words with this one, best first; itself may be among them."""
        terms = self._of[document]
        terms = terms[self._from[terms + 1] - self._from[terms] > 1]  # others find nothing
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self._idf[terms], QUERY_TERMS)[:QUERY_TERMS]]
        if not len(terms):
            return terms
        spans = [slice(self._from[t], self._from[t + 1]) for t in terms]
        found, at = np.unique(np.concatenate([self._owners[s] for s in spans]), return_inverse=True)
        scores = np.bincount(at, np.concatenate([self._weights[s] for s in spans]))
        return found[np.argsort(-scores, kind="stable")]


def sequence_lengths(tokens: int, width: int) -> list[int]:
    """Lengths of the sequences that hold so many tokens: full ones, then powers of two."""
    lengths, rest = [width] * (tokens // width), tokens % width
    while rest >= LEAST_SEQUENCE:
        lengths.append(1 << rest.bit_length() - 1)
        rest -= lengths[-1]
    return lengths + [rest] * (rest > 0)


def pack_shard(documents: list[np.ndarray], words: list[np.ndarray], idf: np.ndarray,
               width: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, length)`` that hold every token once.

    Documents longer than a sequence first fill some of their own. What is left of them and
    all others are packed by likeness: each seed is followed by its unused neighbours.
    """
    starts = [0] * len(documents)
    for i, ids in enumerate(documents):
        while len(ids) - starts[i] >= width:
            yield [(i, starts[i], width)]
            starts[i] += width
    open_ = [i for i, ids in enumerate(documents) if starts[i] < len(ids)]
    if not open_:
        return
    index = LexicalIndex([words[i] for i in open_], idf)
    unused = dict.fromkeys(range(len(open_)))
    for length in sequence_lengths(sum(len(documents[i]) - starts[i] for i in open_), width):
        pieces, room = [], length
        following = iter(())
        while room:
            own = next((x for x in following if x in unused), None)
            if own is None:
                own = next(iter(unused))
                following = iter(index.neighbours(own).tolist())
            i = open_[own]
            taken = min(room, len(documents[i]) - starts[i])
            pieces.append((i, starts[i], taken))
            starts[i] += taken
            room -= taken
            if starts[i] == len(documents[i]):
                del unused[own]
        yield pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, width: int = 2048, end_id: int = 1,
                   shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode whole documents and pack them into sequences of up to ``width`` tokens.

    ``docs`` has ``doc_id`` and ``text``; each document ends with ``end_id``, and a NULL or
    empty text has that token only. Returns a row per piece: ``doc_id``, ``start`` (its
    document's tokens before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence).
    Sequences have no gaps; the last few of a shard are shorter, mostly powers of two.

    Related documents share a shard of about ``shard_tokens``, wherever they are in the table.
    Texts are dealt to shards before they are encoded, so that they are shuffled once. Repeated rows
    and ids are packed each, other columns are ignored, and an empty table gives an empty result.
    """
    end = np.array([end_id], "<u4").tobytes()
    spark = docs.sparkSession
    blocks, weights = related_blocks(docs, TOKEN_BYTES * shard_tokens)
    idf = spark.sparkContext.broadcast(weights)
    # The vocabulary has a fixed size of a few MB.
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))

    def encode(texts: list[bytes], values: dict[bytes, bytes]) -> list:
        terms, first = word_terms(texts)
        return [[join_ids(definition.value, text, values) for text in texts],
                [terms[a:b].astype("<u4").tobytes() for a, b in zip(first[:-1], first[1:])]]

    kinds = to_arrow_schema(StructType.fromDDL(PIECES))
    used = 0  # sequences of this task so far

    def shard(names: list[int], held: list[np.ndarray], words: list[np.ndarray]) -> pa.RecordBatch:
        nonlocal used
        rows, task = [], TaskContext.get().partitionId() << 33
        for pieces in pack_shard(held, words, idf.value, width):
            offset = 0
            for i, start, length in pieces:
                rows.append((names[i], start, length, held[i][start:start + length].tobytes(),
                             len(held[i]), task + used, offset))
                offset += length
            used += 1
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds.types)], schema=kinds)

    def pack(coded: pa.Table) -> pa.Table:
        packed, names, held, words, tokens = [], [], [], [], 0
        for batch in coded.to_batches():
            for name, ids, terms in zip(*(c.to_pylist() for c in batch.columns)):
                # Blocks are about as large as a shard; one that came out far larger is cut.
                if tokens >= 2 * shard_tokens:
                    packed.append(shard(names, held, words))
                    names, held, words, tokens = [], [], [], 0
                names.append(name)
                held.append(np.frombuffer(ids + end, "<u4"))
                words.append(np.frombuffer(terms, "<u4").astype(np.int64))
                tokens += len(held[-1])
        if held:
            packed.append(shard(names, held, words))
        return pa.Table.from_batches(packed, kinds)

    return with_word_values(docs, lambda found: encode_words(definition.value, found), encode,
                            "ids binary, terms binary", blocks=blocks, finish=(pack, PIECES))


def packed_sequences(spark, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of all documents of a folder in sequences of 2048 tokens, with checksums of their ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
