"""Exact Jaccard similarity join of documents on word shingles, as a metric-space join.

Jaccard distance (1 - intersection / union) is a metric, so documents can be divided
around pivots: each joins the region of its nearest pivot, and is copied into every other
region whose pivot is at most two join radii farther away, because only there can it have
a partner. Regions that are still too large are divided again around pivots of their own.

Pivots can't tell apart documents that share nothing, since all their distances are 1. A
first cut therefore uses the same metric on parts of the shingle space: if two sets differ
in at most ``e`` shingles and the space is dealt into more than ``e`` parts, the sets are
equal on one part at least. Documents that are equal on a part are chained into a region;
two documents of different regions can't link.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.llm.components import connected_components
from tablemend.llm.text_arrays import from_planes, mix, shingle_sets, text_slices, to_planes

REGION_SHINGLES = 4_000_000
PIVOTS = 8
_PART, _SEED = np.uint64(0xA0761D6478BD642F), 0xE7037ED1A0B428DB


@lru_cache(maxsize=4)
def _size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First set size of each class, its number of parts, and the empty parts it allows for.

    Sets of a and b shingles that link differ in at most (a+b)(100-p)/(100+p). Some extra
    parts make up for those on which a set has no shingles: up to that many empty parts,
    two linked sets are still equal on a part that isn't empty.
    """
    starts, parts, spare = [1], [], []
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, starts[-1] * 5 // 4))
        differ = 2 * (starts[-1] - 1) * (100 - percent) // (100 + percent)
        smallest, extra = starts[-2] * percent / 100, 0
        for _ in range(4 if differ else 0):  # extra parts leave more of them empty
            empty = (differ + 1 + extra) * math.exp(-smallest / (differ + 1 + extra))
            extra = math.ceil(empty + 3 * math.sqrt(empty))
        spare.append(extra)
        parts.append(differ + 1 + extra)
    return np.array(starts), np.array(parts), np.array(spare)


def _part_sums(shingles: np.ndarray, parts: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For each part of the shingle space, a hash of the set's shingles there, and their number."""
    dealt = mix(shingles ^ np.uint64((seed + 1) * _SEED % (1 << 64)))
    part = ((dealt >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    sums = np.zeros(parts, np.uint64)
    np.add.at(sums, part, mix(dealt + _PART))
    return sums, np.bincount(part, minlength=parts)


def part_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes such that any two sets that link have one in common."""
    starts, parts, spare = _size_classes(percent)
    size = len(shingles)
    if not size:
        return shingles
    first, last = np.searchsorted(starts, [size, size * 100 // percent], "right") - 1
    out = []
    for c in range(first, last + 1):  # the classes that the larger set of a pair can be in
        sums, counts = _part_sums(shingles, int(parts[c]), c)
        tags = mix(np.arange(parts[c], dtype=np.uint64) + np.uint64(c << 40))
        full = counts > 0
        out.append(mix(sums[full] ^ tags[full]))
        if len(full) - full.sum() > spare[c]:
            # More empty parts than allowed for: deal the shingles out once more for each.
            again, _ = _part_sums(shingles, int(parts[c]), c + 1000)
            out += [mix(again ^ tags + tag) for tag in tags[~full]]
    return np.concatenate(out)


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sets = shingle_sets(texts, width)
            marks = [mix(np.array([s.sum(), np.bitwise_xor.reduce(mix(s + _PART))], np.uint64))
                     .tobytes() if len(s) else None for s in sets]
            yield pa.record_batch([rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array(marks, pa.binary())], ["doc_id", "n_shingles", "mark"])
    return run


def _signature_buckets(width: int, percent: int, buckets: int):
    """Packed signatures by bucket; documents with equal ones are chained here at once,
    so a signature leaves a batch once, however many documents have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed():
            signatures, docs = (np.concatenate(x) for x in zip(*held))
            edges, signatures, docs = _chain(signatures, docs)
            bucket = (signatures >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(cuts))
            rows = [to_planes(signatures[cuts[b]:cuts[b + 1]]) + to_planes(docs[cuts[b]:cuts[b + 1]])
                    for b in full]
            return pa.record_batch([pa.array([*full, -1], pa.int32()),
                                    pa.array([*rows, edges.tobytes()], pa.binary())],
                                   ["bucket", "packed"])

        for rows, texts in text_slices(batches):
            for doc, shingles in zip(rows.column("doc_id").to_pylist(), shingle_sets(texts, width)):
                if doc is not None and len(shingles):
                    held.append((own := part_signatures(shingles, percent), np.full(len(own), doc)))
                    size += len(own)
            if size > 1_000_000:
                yield packed()
                held, size = [], 0
        if held:
            yield packed()
    return run


def _forest(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges, sorted, and the smallest node that each one reaches."""
    nodes, ends = np.unique(edges, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    label, before = np.arange(len(nodes)), None
    while before is None or not np.array_equal(label, before):
        before = label.copy()
        low = np.minimum(before[a], before[b])
        for some in (a, b, before[a], before[b]):
            np.minimum.at(label, some, low)
        label = label[label]
    return nodes, nodes[label]


def _chain(signatures: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chain documents with equal signatures: an edge from each to the first of its chain, then
    the distinct signatures, each with the first document of the chain it belongs to."""
    order = np.argsort(signatures, kind="stable")
    signatures, docs = signatures[order], docs[order]
    new = np.ones(len(docs), bool)
    np.not_equal(signatures[1:], signatures[:-1], out=new[1:])
    lead = docs[new][np.cumsum(new) - 1]
    same = lead != docs
    leads = docs[new]
    if not same.any():
        return np.zeros((0, 2), np.int64), signatures[new], leads
    nodes, roots = _forest(np.unique(np.stack([docs[same], lead[same]], 1), axis=0))
    at = np.minimum(np.searchsorted(nodes, leads), len(nodes) - 1)
    leads = np.where(nodes[at] == leads, roots[at], leads)
    own = nodes != roots
    return np.stack([nodes[own], roots[own]], 1), signatures[new], leads


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = []
    for batch in batches:
        for bucket, packed in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket < 0:
                yield _edge_batch(np.frombuffer(packed, np.int64).reshape(-1, 2))
            else:
                half = len(packed) // 2
                held.append((from_planes(packed[:half], "<u8"), from_planes(packed[half:], "<i8")))
    if held:
        yield _edge_batch(_chain(*(np.concatenate(x) for x in zip(*held)))[0])


def _edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(edges[:, 0], pa.int64()), pa.array(edges[:, 1], pa.int64())],
                           ["a", "b"])


def _with_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sets = [s.tobytes() for s in shingle_sets(texts, width)]
            yield pa.record_batch([rows.column("region"), rows.column("doc_id"),
                                   pa.array(sets, pa.binary())], ["region", "doc_id", "shingles"])
    return run


def _links(sets: list[np.ndarray], docs: np.ndarray, percent: int) -> np.ndarray:
    """Edges that connect what links within one region.

    Each document in turn is a pivot: the lists of documents that have its shingles give its
    exact intersection with all others. Distances to the first pivots rule out pairs by the
    triangle inequality, and pairs that are connected already need no look.
    """
    if len(sets) == 1:
        return np.zeros((0, 2), np.int64)
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    lists = np.concatenate([[0], np.cumsum(np.bincount(codes))])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    flags = np.zeros(len(lists), np.int64)
    group = np.arange(len(sets))
    far: list[np.ndarray] = []
    radius = 1 - percent / 100 + 1e-9
    edges = []

    def holders(some: np.ndarray) -> np.ndarray:
        """How many of some shingles each document has."""
        lengths = lists[some + 1] - lists[some]
        at = np.repeat(lists[some] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(owners[at], minlength=len(sets))

    for i in range(len(sets) - 1):
        open_ = (group != group[i]) & (np.maximum(sizes, sizes[i]) * percent
                                       <= np.minimum(sizes, sizes[i]) * 100)
        open_[:i] = False
        for distances in far:
            open_ &= np.abs(distances - distances[i]) <= radius
        if not open_.any():
            continue
        own = codes[starts[i]:starts[i + 1]]
        lengths = lists[own + 1] - lists[own]
        if len(far) == PIVOTS:
            # A partner lacks so few of the shingles that it has one of any that many and one more.
            rarest = own[np.argsort(lengths, kind="stable")[:sizes[i] - -(-percent * sizes[i] // 100) + 1]]
            open_ &= holders(rarest) > 0
        few = np.flatnonzero(open_) if len(far) == PIVOTS and open_.sum() < 20 else None
        if few is None:
            shared = holders(own[lengths > 1])
        else:
            flags[own], shared = 1, np.zeros(len(sets), np.int64)
            for j in few:
                shared[j] = flags[codes[starts[j]:starts[j + 1]]].sum()
            flags[own] = 0
        shared[i] = sizes[i]
        union = sizes + sizes[i] - shared
        if len(far) < PIVOTS:
            far.append(1 - shared / union)
        for j in np.flatnonzero(open_ & (100 * shared >= percent * union)):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                edges.append((docs[i], docs[j]))
    return np.array(edges, np.int64).reshape(-1, 2)


def _regions_joined(percent: int):
    """Joins each region of rows that are sorted by region."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, docs, sets = None, [], []
        for batch in batches:
            for r, doc, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if r != region:
                    if len(docs) > 1:
                        yield _edge_batch(_links(sets, np.array(docs), percent))
                    region, docs, sets = r, [], []
                docs.append(doc)
                sets.append(np.frombuffer(packed, np.uint64))
        if len(docs) > 1:
            yield _edge_batch(_links(sets, np.array(docs), percent))
    return run


def _nearest_pivots(percent: int):
    """Deals documents to the region of the nearest pivot and those in reach of its border."""
    radius = 1 - percent / 100 + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            for region, doc, packed, pivots in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.frombuffer(packed, np.uint64)
                distances = []
                for pivot in pivots:
                    other = np.frombuffer(pivot["shingles"], np.uint64)
                    shared = len(np.intersect1d(own, other, assume_unique=True))
                    distances.append(1 - shared / (len(own) + len(other) - shared))
                reach = min(distances) + 2 * radius
                out += [(region, pivot["doc_id"], doc) for pivot, d in zip(pivots, distances)
                        if d <= reach]
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out)] if out else
                                  [pa.array([], pa.int64())] * 3, ["region", "pivot", "doc_id"])
    return run


def _shingles_by_bucket(buckets: int):
    """Packed shingles by bucket, with the document each is from; one that several documents here
    have leaves once and without any, and those documents are credited with it at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed():
            shingles, docs = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(shingles)
            shingles, docs = shingles[order], docs[order]
            first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
            again = np.diff([*first, len(shingles)]) > 1
            credited = docs[np.repeat(again, np.diff([*first, len(shingles)]))]
            parts = []
            for some in (first[~again], first[again]):
                bucket = (shingles[some] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                parts.append((some, np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))))
            (single, a), (several, b) = parts
            rows = [(i, to_planes(np.concatenate([shingles[single[a[i]:a[i + 1]]], shingles[several[b[i]:b[i + 1]]]])),
                     to_planes(docs[single[a[i]:a[i + 1]]])) for i in range(buckets)]
            ids, counts = np.unique(credited, return_counts=True)
            rows.append((-1, ids.tobytes(), counts.astype(np.int64).tobytes()))
            return pa.record_batch([pa.array(x, kind) for x, kind in
                                    zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                   ["bucket", "keys", "docs"])

        for batch in batches:
            for doc, shingles in zip(batch.column("doc_id").to_pylist(), batch.column("shingles").to_pylist()):
                own = np.frombuffer(shingles, np.uint64)
                if len(own):
                    held.append((own, np.full(len(own), doc)))
                    size += len(own)
                if size > 1_000_000:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()
    return run


def _shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles each document shares with any other, as far as this task knows."""
    def counted(ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(counts, pa.int64())], ["doc_id", "shared"])

    single, several, docs = [], [], []
    for batch in batches:
        for bucket, keys, owners in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket < 0:
                yield counted(np.frombuffer(keys, np.int64), np.frombuffer(owners, np.int64))
                continue
            keys, owners = from_planes(keys, "<u8"), from_planes(owners, "<i8")
            single.append(keys[:len(owners)])
            several.append(keys[len(owners):])
            docs.append(owners)
    if docs:
        alone = np.concatenate(single)
        keys, at, number = np.unique(np.concatenate([alone, *several, *several]), return_inverse=True,
                                     return_counts=True)
        yield counted(*np.unique(np.concatenate(docs)[number[at[:len(alone)]] > 1], return_counts=True))


def _without_loners(cells: DataFrame, sets, percent: int, limit: int) -> DataFrame:
    """Leave out the documents of large regions that share too few shingles to link with any.

    A document has at least ``percent`` of its shingles in common with each partner, so at least
    as many occur in other documents too. Texts that only hold a common passage go here, before
    regions are divided, with one shuffle of their shingles. ``least`` is the size of a document's
    smallest text.
    """
    buckets = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = cells.groupBy("region").agg(F.sum("n_shingles").alias("size")).where(F.col("size") > limit)
    members = cells.join(large, "region", "left_semi")
    shared = (sets(members.select("region", "doc_id"), _shingles_by_bucket(buckets),
                   "bucket int, keys binary, docs binary")
              .repartition(buckets, F.when(F.col("bucket") < 0, F.xxhash64("keys")).otherwise(F.col("bucket")))
              .mapInArrow(_shared_shingles, "doc_id long, shared long")
              .groupBy("doc_id").agg(F.sum("shared").alias("shared")))
    kept = members.join(shared, "doc_id").where(F.col("shared") * 100 >= F.col("least") * percent)
    return (cells.join(large, "region", "left_anti").unionByName(kept.select(cells.columns))
            .drop("least").checkpoint())


def _divide(cells: DataFrame, sets, percent: int, limit: int) -> DataFrame:
    """Divide regions ``(region, doc_id, n_shingles)`` until each has at most ``limit`` shingles.

    A region that its pivots hardly divide (its documents are all about equally far from
    each other) is dealt into blocks instead, and each pair of blocks becomes a region.
    """
    done = []
    while True:
        sizes = cells.groupBy("region").agg(F.sum("n_shingles").alias("size"),
                                            F.count("*").alias("docs"))
        large = sizes.where((F.col("size") > limit) & (F.col("docs") > 2)).checkpoint()
        if large.isEmpty():
            break
        done.append(cells.join(large, "region", "left_anti"))
        parts = cells.join(large.select("region", "size"), "region")
        drawn = cells.join(large, "region", "left_semi").groupBy("region").agg(F.array_distinct(
            F.array(*[F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(PIVOTS)]))
            .alias("drawn"))
        pivots = (sets(drawn.select("region", F.explode("drawn").alias("doc_id")))
                  .groupBy("region").agg(F.collect_list(F.struct("doc_id", "shingles")).alias("pivots")))
        placed = (sets(parts.select("region", "doc_id")).join(pivots, "region")
                  .select("region", "doc_id", "shingles", "pivots")
                  .mapInArrow(_nearest_pivots(percent), "region long, pivot long, doc_id long"))
        placed = placed.join(parts, ["region", "doc_id"]).checkpoint()
        shrunk = (placed.groupBy("region", "pivot").agg(F.sum("n_shingles").alias("now"),
                                                         F.first("size").alias("size"))
                  .groupBy("region").agg((F.max("now") < F.max("size") * 0.7).alias("divided")))
        placed = placed.join(shrunk, "region")
        around = placed.where("divided").select(
            F.xxhash64("region", "pivot").alias("region"), "doc_id", "n_shingles")
        blocks = F.ceil(F.col("size") * 2 / limit).cast("int") + 1
        whole = (parts.join(shrunk.where("not divided"), "region")
                 .withColumn("blocks", blocks)
                 .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        done.append(whole.where("own <> other or blocks = 1").select(
            F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"),
            "doc_id", "n_shingles"))
        cells = around.checkpoint()
    for part in done:
        cells = cells.unionByName(part)
    return cells


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80,
                       region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Group the documents whose shingle sets have a Jaccard index of ``percent`` or more.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored. Words are
    lower-cased (A-Z only). Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that a chain of links reaches, itself included.

    Texts that are NULL, empty or without words have no shingles and link with nothing.
    Rows with equal sets always link, repeated rows included. Rows that share a ``doc_id``
    count as one document with several texts. A row without ``doc_id`` keeps a NULL id and
    gets the component of the rows with an equal set, or NULL. An empty table gives an
    empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text"))
    spark = docs.sparkSession
    profiles = docs.mapInArrow(_profiles(width), "doc_id long, n_shingles long, mark binary").checkpoint()
    # Equal sets are one document from here on: the one with the smallest id.
    first = (profiles.where("mark is not null and doc_id is not null").groupBy("mark")
             .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")))
    copies = (profiles.join(first.where("first < last"), "mark")
              .select("doc_id", "first").distinct().checkpoint())

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chained = (docs.mapInArrow(_signature_buckets(width, percent, buckets), "bucket int, packed binary")
               .repartition(buckets, F.when(F.col("bucket") < 0, F.xxhash64("packed"))
                            .otherwise(F.col("bucket")))
               .mapInArrow(_chained, "a long, b long").distinct())
    # An id that also has another text stays, so that this text is compared too.
    several = (profiles.where("mark is not null").groupBy("doc_id")
               .agg((F.min(F.xxhash64("mark")) < F.max(F.xxhash64("mark"))).alias("several")).where("several"))
    replaced = copies.join(several, "doc_id", "left_anti").checkpoint()
    for end in ("a", "b"):
        chained = (chained.join(replaced.select(F.col("doc_id").alias(end), "first"), end, "left")
                   .withColumn(end, F.coalesce("first", end)).drop("first"))
    cells = (connected_components(chained.where("a <> b").distinct())
             .select(F.col("component").alias("region"), F.col("node").alias("doc_id")))
    sized = profiles.where("n_shingles > 0").groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min("n_shingles").alias("least"))
    cells = cells.join(sized, "doc_id").checkpoint()

    def sets(members: DataFrame, finish: Callable = iter,
             schema: str = "region long, doc_id long, shingles binary") -> DataFrame:
        # What is made of the sets at once is made in the same step: another one would keep a second
        # Python process for each core.
        made = _with_sets(width)
        return (docs.join(members, "doc_id").select("region", "doc_id", "text")
                .mapInArrow(lambda batches: finish(made(batches)), schema))

    cells = _divide(_without_loners(cells, sets, percent, region_shingles), sets, percent, region_shingles)
    links = (sets(cells.select("region", "doc_id")).repartition("region")
             .sortWithinPartitions("region").mapInArrow(_regions_joined(percent), "a long, b long"))
    same = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links.unionByName(same))
    by_mark = first.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "mark", F.coalesce("component", "first").alias("component_id"))
    return (profiles.join(by_mark, "mark", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_copies(spark, sf_dir: str) -> DataFrame:
    """Group the documents of a folder that share 90 % of their three-word shingles."""
    return jaccard_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3, 90)
