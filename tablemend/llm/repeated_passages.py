"""Removing passages that occur more than once in a corpus, byte by byte.

A byte goes if it lies in any string of ``length`` bytes that starts at two places or more.
Sorting all suffixes of a corpus would show these strings, but moves every byte many times.
Here, positions are sorted into buckets, and only where there is something to refine, buckets are
refined by the buckets of later positions:

1. Each string belongs to the position of the smallest hash among its q-grams, so equal strings
   belong to equal q-grams at the same distance. Neighbouring strings that share a position form
   a run. Runs fall into buckets by that q-gram.
2. Runs of a bucket with equal text are repeated as a whole, and one stands for all of them from
   here on; a run alone in its bucket is unique.
3. Buckets with different runs, mostly the edges of repeated passages, go to tasks. There, positions
   are numbered by their first bytes, and then again and again by their own number and that of the
   position where those bytes end. Each round uses the numbers of the one before and so doubles
   the bytes that they stand for; positions that are alone with their number leave.
4. A bucket with too many runs for a task is spread over all tasks by a hash of each whole string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemend.llm.text_arrays import SpanHasher, mix, text_slices

LENGTH = 200
#: Runs of one bucket that are compared in one task at most; larger buckets are spread over all tasks.
BUCKET_RUNS = 20_000
#: Runs of small buckets that are compared together, about: few enough for a processor's cache.
COMPARED_RUNS = 250
_RUNS = "gram long, run long, key long, anchor int, low int, high int"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, values.max(), values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def text_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings that belong to one position.

    Returns each run's text number, q-gram hash, hash of its whole text, that position and the
    first and last start of its strings, all relative to the text.
    """
    gram = max(1, length * 2 // 5)
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 6
    hasher = SpanHasher(data)
    places = np.arange(len(data) - gram + 1)
    hashes = hasher.spans(places, places + gram)
    # The low bits of each hash make room for its position, so a minimum tells where it is.
    bits = np.uint64(len(places).bit_length())
    ranked = hashes >> bits << bits | places.astype(np.uint64)
    owner = (sliding_minimum(ranked, length - gram + 1) & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    strings = np.flatnonzero(text_of[:len(owner)] == text_of[length - 1:])
    if not len(strings):
        return (np.zeros(0, np.int64),) * 6
    owner, text_of = owner[strings], text_of[strings]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (text_of[1:] != text_of[:-1])])
    low, high = strings[new], strings[np.concatenate([new[1:], [True]])]
    owner, text_of = owner[new], text_of[new]
    whole = mix(hasher.spans(low, high + length) ^ mix((owner - low).astype(np.uint64)))
    begin = begins[text_of]
    return (text_of, hashes[owner].view(np.int64), whole.view(np.int64), owner - begin, low - begin, high - begin)


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "_text"):
            text_of, gram, whole, *places = text_runs(texts, length)
            keys = rows.column("_key").to_numpy()[text_of]
            yield pa.record_batch([pa.array(gram), pa.array(whole), pa.array(keys),
                                   *(pa.array(x.astype(np.int32)) for x in places)],
                                  ["gram", "run", "key", "anchor", "low", "high"])
    return run


def _contexts(length: int):
    """The text of each open run, cut from the whole text it is in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "_text"):
            out = [(r["gram"], key, r["anchor"], r["low"], r["high"], text[r["low"]:r["high"] + length])
                   for key, text, runs in zip(rows.column("_key").to_pylist(), texts, rows.column("runs").to_pylist())
                   for r in runs]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)],
                                  ["bucket", "key", "anchor", "low", "high", "context"])
    return run


def number_repeated(data: np.ndarray, length: int) -> np.ndarray:
    """Number every position by the string of ``length`` bytes that starts there.

    Equal strings have equal numbers above 0. Strings that start once and positions too close
    to the end have 0.
    """
    width = min(8, length)
    count = len(data) - width + 1
    grams = np.zeros(max(0, count), np.uint64)
    for k in range(width):
        grams = grams << np.uint64(8) | data[k:k + len(grams)]
    numbers, places = np.zeros(len(data), np.int64), np.arange(len(grams))
    while True:
        order = np.argsort(grams)
        ranked = grams[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1], [True]])[-len(ranked) - 1:]
        shared = ~(new[:-1] & new[1:])
        numbers[:] = 0
        numbers[places[order[shared]]] = np.cumsum(new[:-1])[shared]
        if width == length:
            return numbers
        step = min(width, length - width)
        places = np.flatnonzero(numbers[:-step])
        places = places[numbers[places + step] > 0]
        grams = numbers[places] * (len(data) + 1) + numbers[places + step]
        width += step


def _strings(rows: list[tuple], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts of some open runs, and for every string its run, its start in the whole
    text and its start in the joined texts."""
    lows, highs = (np.array([r[i] for r in rows], np.int64) for i in (3, 4))
    counts = highs - lows + 1
    row = np.repeat(np.arange(len(rows)), counts)
    step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.cumsum([0, *(len(r[5]) for r in rows)])[:-1][row] + step
    return np.frombuffer(b"".join(r[5] for r in rows), np.uint8), row, lows[row] + step, begins


def _spans(keys, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys, pa.int64()), pa.array(starts, pa.int32()),
                            pa.array(ends, pa.int32())], ["key", "start", "end"])


def _compared(length: int):
    """Spans of the strings that two runs of a bucket share; rows come sorted by bucket."""
    def compare(rows: list[tuple]) -> pa.RecordBatch:
        data, row, start, begins = _strings(rows, length)
        # Runs of a text can overlap, so a number can be shared by copies of one string.
        numbers = number_repeated(data, length)[begins]
        again = np.flatnonzero((numbers > 0) & (np.bincount(numbers)[numbers] > 1))
        new = np.ones(len(again) + 1, bool)  # where a span of neighbouring strings begins
        new[1:-1] = (np.diff(again) != 1) | (np.diff(row[again]) != 0)
        keys = np.array([r[1] for r in rows], np.int64)
        return _spans(keys[row[again[new[:-1]]]], start[again[new[:-1]]], start[again[new[1:]]] + length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(held) >= COMPARED_RUNS and held[-1][0] != row[0]:
                    yield compare(held)
                    held = []
                held.append(row)
        if held:
            yield compare(held)
    return run


def _string_marks(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 5000):
                rows = list(zip(*(c.to_pylist() for c in batch.slice(first, 5000).columns)))
                data, row, start, begins = _strings(rows, length)
                marks = SpanHasher(data).spans(begins, begins + length)
                keys = np.array([r[1] for r in rows], np.int64)[row]
                yield pa.record_batch([pa.array(marks.view(np.int64)), pa.array(keys),
                                       pa.array(start.astype(np.int32))], ["mark", "key", "start"])
    return run


def _cut(out: StructType, whole_characters: bool):
    """Remove the spans of each row from its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "_text"):
            kept, removed = [], []
            for text, spans in zip(texts, rows.column("_spans").to_pylist()):
                parts, merged, at = [], [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if merged and start <= at:
                        merged[-1]["end"] = at = max(at, end)
                        continue
                    parts.append(text[at:start])
                    merged.append({"start": start, "end": end})
                    at = end
                rest = b"".join([*parts, text[at:]])
                kept.append(rest.decode("utf-8", "ignore").encode() if whole_characters else rest)
                removed.append(merged)
            columns = dict(zip(rows.schema.names, rows.columns))
            columns |= {"kept": pa.array(kept, pa.binary()),
                        "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))}
            yield pa.record_batch([columns[name] for name in out.names], out.names)
    return run


def remove_repeated(docs: DataFrame, length: int = LENGTH, carried: list[str] | None = None,
                    bucket_runs: int = BUCKET_RUNS, whole_characters: bool = False) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts elsewhere.

    ``docs`` has ``doc_id`` and ``text``. Returns the ``carried`` columns (all unless given),
    ``kept`` (the UTF-8 bytes that stay, joined) and ``removed``, an array of the maximal runs
    ``(start, end)`` of removed bytes; columns of ``docs`` with these names are replaced.

    Strings may overlap and may repeat within a text, but don't cross texts. All occurrences
    go, the first included, so repeated rows of ``length`` bytes or more become empty. NULL and
    shorter texts stay whole, and an empty table gives an empty result. A cut can split a character
    of several bytes; ``whole_characters`` leaves the rest of it out of ``kept`` too.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    carried = [c for c in (docs.columns if carried is None else carried) if c not in ("kept", "removed")]
    # Rows with the same id and text share a key, and so their spans.
    docs = docs.select(*[F.col(f"`{c}`") for c in carried], F.col("text").cast("binary").alias("_text"),
                       F.xxhash64("text", "doc_id").alias("_key"))

    # One shuffle and one sort by bucket and run tell which runs are copies, and which buckets are open.
    bucket, copies, place = Window.partitionBy("gram"), Window.partitionBy("gram", "run"), F.struct("key", "low")
    runs = (docs.select("_text", "_key").mapInArrow(_runs(length), _RUNS)
            .select("*", (F.count("*").over(copies) > 1).alias("copied"),
                    (F.min(place).over(copies) == place).alias("first"))
            .select("*", F.count("*").over(bucket).alias("n"),
                    (F.min("run").over(bucket) < F.max("run").over(bucket)).alias("open"))
            .where("n > 1").select("gram", "key", "anchor", "low", "high", "copied", (F.col("open") & F.col("first"))
                                   .alias("open"), "n").checkpoint())

    texts = docs.repartition(count, "_key")
    wanted = (runs.where("open").groupBy("key").agg(F.collect_set(F.struct("gram", "anchor", "low", "high", "n"))
                                                    .alias("runs")))
    # The large buckets are known beforehand, so that texts are shuffled once if there are none.
    large = F.col("n") > bucket_runs
    spans = runs.where("copied").select("key", F.col("low").alias("start"), (F.col("high") + length).alias("end"))

    def contexts(some: DataFrame) -> DataFrame:
        # All columns go along, so that Spark can use the shuffled texts again for the result.
        return (texts.join(some, texts["_key"] == some["key"]).drop("key")
                .mapInArrow(_contexts(length), "bucket long, key long, anchor int, low int, high int, context binary"))

    small = wanted.withColumn("runs", F.filter("runs", lambda r: r["n"] <= bucket_runs)).where("size(runs) > 0")
    spans = spans.unionByName(contexts(small).repartition(count, "bucket").sortWithinPartitions("bucket")
                              .mapInArrow(_compared(length), "key long, start int, end int"))
    if not runs.where(F.col("open") & large).isEmpty():
        rest = wanted.withColumn("runs", F.filter("runs", lambda r: r["n"] > bucket_runs)).where("size(runs) > 0")
        strings = contexts(rest).mapInArrow(_string_marks(length), "mark long, key long, start int")
        twice = strings.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
        spans = spans.unionByName(strings.join(twice, "mark", "left_semi").select(
            "key", "start", (F.col("start") + length).alias("end")))
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    made = StructType.fromDDL("kept binary, removed array<struct<start: int, end: int>>")
    out = StructType([f for f in docs.schema if f.name in carried] + list(made))
    return texts.join(spans, texts["_key"] == spans["key"], "left").drop("key", "_key").mapInArrow(
        _cut(out, whole_characters), out)


def unrepeated_texts(spark, sf_dir: str) -> DataFrame:
    """What stays of every document of a folder without passages of 200 bytes that repeat."""
    cut = remove_repeated(spark.read.parquet(f"{sf_dir}/documents.parquet"), carried=["doc_id"])
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
