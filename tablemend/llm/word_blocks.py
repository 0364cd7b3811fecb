"""Looking up every distinct word of a corpus once, and giving the results back to the texts.

Texts are packed into blocks of a few MB. Each block sends its distinct words, by the bucket they
fall in, to the task that resolves that bucket, and gets their values back in the same order. The
texts themselves are shuffled once; no vocabulary is ever held whole in one place. All that is
shuffled is compressed many texts or words at a time, which takes far less room than row by row.
"""

from __future__ import annotations

import pickle
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablemend.llm.text_arrays import text_slices

BLOCK_BYTES = 8 << 20
#: Some texts of a block: their ids, their sizes, and all of them compressed together.
PACKED = "block long, ids array<long>, sizes array<long>, texts binary"
_PACKED = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                     ("texts", pa.binary())])
_SQUEEZED = "size long, {} binary"


def squeeze(data: bytes) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True) if data else b""


def unsqueeze(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, codec="zstd", asbytes=True) if size else b""


def pack_texts(block: int, ids: list[int | None], texts: list[bytes]) -> dict:
    """A row of ``PACKED``."""
    return {"block": block, "ids": ids, "sizes": [len(t) for t in texts], "texts": squeeze(b"".join(texts))}


def packed_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_PACKED)


def _unpack(row: dict) -> tuple[list[int | None], list[bytes]]:
    data, texts, start = unsqueeze(row["texts"], sum(row["sizes"])), [], 0
    for size in row["sizes"]:
        texts.append(data[start:start + size])
        start += size
    return row["ids"], texts


def text_blocks(docs: DataFrame, blocks: int, *columns: Column | str) -> DataFrame:
    """The given columns and ``text`` as bytes, dealt evenly into blocks by row number.

    That way repeated rows and ids don't fall into the same ``block``.
    """
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).alias("block")
    return (docs.select(*columns, F.col("text").cast("binary").alias("text"), block)
            .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block"))


def packed_blocks(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` as rows of ``PACKED``; neighbours share blocks of about ``BLOCK_BYTES``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 33, 0
        for rows, texts in text_slices(batches, limit=1 << 20):
            if size > BLOCK_BYTES:
                block, size = block + 1, 0
            size += sum(map(len, texts))
            yield packed_batch([pack_texts(block, rows.column("doc_id").to_pylist(), texts)])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(pack, PACKED))


def words_by_bucket(texts: Iterable[bytes], buckets: int, prefix: int | None) -> list[tuple[int, list[bytes]]]:
    """The distinct words of ``texts`` by bucket, each bucket's in order.

    Words that agree in their first ``prefix`` bytes share a bucket. Long words, such as addresses that
    all begin alike, have to agree in four times as many.
    """
    found: dict[int, list[bytes]] = defaultdict(list)
    for word in {word for text in texts for word in text.split()}:
        shared = word if prefix is None else word[:prefix if len(word) <= 3 * prefix else 4 * prefix]
        found[zlib.crc32(shared) % buckets].append(word)
    return [(bucket, sorted(found[bucket])) for bucket in sorted(found)]


def with_word_values(docs: DataFrame, resolve: Callable, apply: Callable, schema: str,
                     prefix: int | None = None, blocks: DataFrame | None = None,
                     finish: tuple[Callable, str] | None = None) -> DataFrame:
    """Derive columns from texts through a value for each distinct word.

    ``resolve(words)`` takes sorted distinct words (bytes without white space) and returns a
    value, a number or bytes, for each; every word of the corpus is in one call only. ``prefix`` brings
    words that begin alike into the same call, as in :func:`words_by_bucket`. ``apply(texts, values)`` takes
    texts as bytes and a dict of the values of all their words, and returns one sequence for
    each column of ``schema``. The result has ``doc_id`` and these columns, with a row for
    each row of ``docs``; a NULL text counts as empty.

    Neighbours share a block unless ``blocks`` has the texts dealt otherwise, as rows of ``PACKED``.
    ``finish`` is a function and a schema: the function takes the table of a whole block and returns the
    one that goes out instead. A step of its own after this one would keep a second Python process for
    each core, and pass all that was derived through both.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (packed_blocks(docs) if blocks is None else blocks).repartition(count, "block")

    def ask(block: int, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        asked = [(bucket, b"\n".join(words)) for bucket, words in words_by_bucket(texts, count, prefix)]
        if asked:
            yield pa.record_batch([pa.array([block] * len(asked), pa.int64()), pa.array([b for b, _ in asked], pa.int64()),
                                   pa.array([len(w) for _, w in asked], pa.int64()),
                                   pa.array([squeeze(w) for _, w in asked], pa.binary())],
                                  ["block", "bucket", "size", "words"])

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, texts = None, []
        for batch in batches:
            for row in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                if row["block"] != current:
                    yield from ask(current, texts)
                    current, texts = row["block"], []
                texts += _unpack(row)[1]
        yield from ask(current, texts)

    def resolved(asked: pa.Table) -> pa.Table:
        lists = [unsqueeze(words.as_py(), size.as_py()).split(b"\n")
                 for words, size in zip(asked.column("words"), asked.column("size"))]
        distinct = sorted({word for words in lists for word in words})
        values = dict(zip(distinct, resolve(distinct)))
        found = [pickle.dumps([values[word] for word in words]) for words in lists]
        return pa.table([asked.column("block"), asked.column("bucket"), pa.array([len(x) for x in found], pa.int64()),
                         pa.array([squeeze(x) for x in found], pa.binary())], ["block", "bucket", "size", "found"])

    answers = (blocks.sortWithinPartitions("block")
               .mapInArrow(distinct_words, "block long, bucket long, " + _SQUEEZED.format("words"))
               .groupBy("bucket").applyInArrow(resolved, "block long, bucket long, " + _SQUEEZED.format("found")))
    arrow = to_arrow_schema(StructType.fromDDL(f"doc_id long, {schema}"))

    def applied(packed: pa.Table, answers: pa.Table) -> pa.Table:
        runs = [_unpack(row) for row in packed.to_pylist()]
        found = {bucket.as_py(): (data, size) for bucket, data, size in
                 zip(answers.column("bucket"), answers.column("found"), answers.column("size"))}
        values: dict = {}
        for bucket, words in words_by_bucket((text for _, texts in runs for text in texts), count, prefix):
            data, size = found.pop(bucket)
            values.update(zip(words, pickle.loads(unsqueeze(data.as_py(), size.as_py()))))
        made = []
        for ids, texts in runs:
            made.append(pa.record_batch([pa.array(x, kind) for x, kind in zip([ids, *apply(texts, values)], arrow.types)],
                                        schema=arrow))
        table = pa.Table.from_batches(made, arrow)
        return finish[0](table) if finish else table

    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(applied, finish[1] if finish else f"doc_id long, {schema}"))
