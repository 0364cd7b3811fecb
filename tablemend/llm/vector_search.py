"""Approximate nearest neighbours by inner product, with early abandoning inside inverted lists.

One more component makes all vectors equally long, so that the largest inner product is the
smallest distance. Vectors lie in lists around centroids, and a query looks through the
lists nearest to it. There, vectors are rotated at random and scanned in blocks of columns:
after a rotation, the distance over the first columns estimates the whole, and a test tells
when a vector is all but certain to be too far away, after which its other columns aren't read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the centroids, and the number of lists to look through, are fitted to at most.
SAMPLE = 40_000
LISTS = 2_048
#: Vectors and queries that meet in one call at most; longer lists are cut.
BLOCK = 20_000
COLUMNS = 16
#: Standard deviations of the estimate from which on a vector is abandoned.
DEVIATIONS = 2.5
RECALL = 0.97


@dataclass
class ListIndex:
    centroids: np.ndarray
    rotation: np.ndarray
    longest: float
    probes: int
    kind: str

    def unpack(self, packed: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(packed), self.kind).reshape(len(packed), -1).astype(np.float64)

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(
            np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def nearest(self, points: np.ndarray, count: int) -> np.ndarray:
        away = (self.centroids ** 2).sum(1) - 2 * points @ self.centroids.T
        return np.argsort(away, 1, kind="stable")[:, :count]


def fit_index(sample: np.ndarray, total: int, longest: float, k: int, kind: str) -> ListIndex:
    """Fit centroids to a sample, and the number of lists that hold enough of its true neighbours."""
    rng = np.random.default_rng(7)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = ListIndex(np.zeros((1, len(rotation))), rotation, longest, 1, kind)
    points = index.rotated(sample)
    count = int(min(LISTS, max(1, np.sqrt(total) / 2), max(1, len(points) // 15)))
    index.centroids = points[rng.choice(len(points), count, replace=False)]
    for _ in range(8):
        own = index.nearest(points, 1)[:, 0]
        order = np.argsort(own, kind="stable")
        used, at = np.unique(own[order], return_index=True)
        index.centroids[used] = (np.add.reduceat(points[order], at) / np.diff([*at, len(own)])[:, None])
    own = index.nearest(points, 1)[:, 0]
    asked = rng.choice(len(sample), min(500, len(sample)), replace=False)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argpartition(-scores, min(k, len(sample) - 1), 1)[:, :k] if len(sample) > 1 else np.zeros((1, 1), int)
    place = np.argsort(index.nearest(index.rotated(sample[asked], True), count), 1)
    index.probes = int(np.quantile(np.take_along_axis(place, own[best], 1), RECALL, method="higher")) + 1
    return index


def scan(query: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``vectors`` among which the ``k`` nearest to ``query`` are; both are rotated.

    The nearest by the first columns are measured in full and set the bound. All others are
    dropped as soon as their distance over some columns, scaled up, lies too far beyond it.
    """
    width = vectors.shape[1]
    part = ((vectors[:, :COLUMNS] - query[:COLUMNS]) ** 2).sum(1)
    if len(vectors) <= k:
        return np.arange(len(vectors))
    first = np.argpartition(part, k - 1)[:k]
    bound = ((vectors[first] - query) ** 2).sum(1).max() * (1 + 1e-9)
    alive = np.arange(len(vectors))
    for seen in range(COLUMNS, width, COLUMNS):
        near = part * (width / seen) <= bound * (1 + DEVIATIONS / np.sqrt(seen)) ** 2
        alive, part = alive[near], part[near]
        part = part + ((vectors[alive, seen:seen + COLUMNS] - query[seen:seen + COLUMNS]) ** 2).sum(1)
    return np.union1d(alive[part <= bound], first)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, among all other rows.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (array of numbers); ``is_query``
    picks the queries. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller ``vec_id``. The search is
    approximate: the number of lists it looks through is fitted to find at least nine in ten
    true neighbours. If there are at most ``k`` other rows, all are returned.

    Rows without ``vec_id``, and vectors that are NULL, zero, of another length than most, or
    hold a NULL or non-finite component take no part. Rows that share a ``vec_id`` count as
    one. Other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    parts = F.transform("embedding", lambda x: x.cast("double"))
    sound = vectors.where("vec_id is not null and embedding is not null").where(
        F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(parts, lambda x: x != 0))
    length = sound.agg(F.mode(F.size("embedding"))).first()[0]
    schema = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], schema)

    def packed(batches):
        for batch in batches:
            rows = batch.column("embedding").to_pylist()
            yield pa.record_batch([batch.column("vec_id").cast(pa.int64()), batch.column("asks"),
                                   pa.array([np.array(x, kind).tobytes() for x in rows], pa.binary()),
                                   pa.array([float(np.dot(x, x)) for x in map(np.float64, rows)])],
                                  ["vec_id", "asks", "vector", "norm"])

    table = (sound.where(F.size("embedding") == length)
             .select("vec_id", F.coalesce(is_query, F.lit(False)).alias("asks"), "embedding")
             .mapInArrow(packed, "vec_id long, asks boolean, vector binary, norm double")
             .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("norm").alias("norm"),
                                    F.max("asks").alias("asks")).checkpoint())
    total, norm = table.agg(F.count("*"), F.max("norm")).first()
    rate = SAMPLE / 2 / total
    drawn = [r["vector"] for r in table.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < rate * 1e6)
             .select("vector").limit(SAMPLE).collect()] or [table.first()["vector"]]
    sample = np.frombuffer(b"".join(map(bytes, drawn)), kind).reshape(len(drawn), -1).astype(np.float64)
    index = spark.sparkContext.broadcast(fit_index(sample, total, float(np.sqrt(norm)), k, kind))

    def placed(queries: bool):
        def run(batches):
            for batch in batches:
                if not len(batch):
                    continue
                own = index.value
                points = own.rotated(own.unpack(batch.column("vector").to_pylist()), queries)
                lists = own.nearest(points, own.probes if queries else 1)
                yield pa.record_batch([batch.column("vec_id"), batch.column("vector"),
                                       pa.array(lists.tolist(), pa.list_(pa.int32()))],
                                      ["vec_id", "vector", "lists"])
        return run

    schema_placed = "vec_id long, vector binary, lists array<int>"
    members = (table.select("vec_id", "vector").mapInArrow(placed(False), schema_placed)
               .withColumn("list", F.col("lists")[0]).checkpoint())
    cuts = members.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("cuts"))
    members = members.join(cuts, "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), "cuts").cast("int"))
    asked = (table.where("asks").select("vec_id", "vector").mapInArrow(placed(True), schema_placed)
             .select("vec_id", "vector", F.explode("lists").alias("list")))
    few = asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("turns"))
    asked = (asked.join(cuts, "list").join(few, "list")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
             .withColumn("turn", F.pmod(F.xxhash64("vec_id"), "turns").cast("int")))
    members = members.join(few, "list").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))

    def searched(found: pa.Table, queries: pa.Table) -> pa.Table:
        own, out = index.value, []
        if len(found) and len(queries):
            ids = found.column("vec_id").to_numpy()
            order = np.argsort(ids)
            ids, exact = ids[order], own.unpack(found.column("vector").to_pylist())[order]
            vectors = own.rotated(exact)
            asking = own.unpack(queries.column("vector").to_pylist())
            for query, q, turned in zip(queries.column("vec_id").to_pylist(), asking, own.rotated(asking, True)):
                rows = scan(turned, vectors, k + 1)
                rows = rows[ids[rows] != query]
                scores = (exact[rows] * q).sum(1)
                best = np.lexsort((ids[rows], -scores))[:k]
                out.append((np.full(len(best), query), ids[rows][best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    key = ["list", "block", "turn"]
    hits = (members.select(*key, "vec_id", "vector").groupBy(*key)
            .cogroup(asked.select(*key, "vec_id", "vector").groupBy(*key))
            .applyInArrow(searched, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector of a folder."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
