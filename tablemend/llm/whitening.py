"""Whitening of embeddings with a covariance from variances alone.

The variance of a sum of two dimensions is the sum of their variances and twice their covariance.
So each task adds up squares only: of every centred dimension and of every sum of two. What these
lack of each other gives all covariances. The vectors are whole numbers and so are the sums,
which makes the result exact however large the table is and however its rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are rounded down to whole numbers after multiplying by SCALE, and moved by OFFSET.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
            "explained double, identity_error double")


def whole_vectors(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """The last column's vectors as rows of whole numbers."""
    parts = batch.columns[-1].flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    return np.floor(parts.astype(np.float64) * SCALE).astype(np.int64) + OFFSET


def exact(values: np.ndarray, rows: int) -> np.ndarray:
    """``values`` in a kind of number that holds the sum of ``rows`` squared sums of two of them."""
    largest = int(np.abs(values).max(initial=0))
    return values if 4 * largest ** 2 * max(rows, 1) < 1 << 62 else values.astype(object)


def pair_squares(centred: np.ndarray) -> list[np.ndarray]:
    """For each dimension, the summed squares of it and of its sums with the later dimensions."""
    centred = exact(centred, len(centred))
    return [np.concatenate([(own ** 2).sum(keepdims=True), ((own[:, None] + later) ** 2).sum(0)])
            for own, later in ((centred[:, i], centred[:, i + 1:]) for i in range(centred.shape[1]))]


@dataclass(frozen=True)
class Whitening:
    """Turns whole vectors into ``len(values)`` uncorrelated components of variance 1."""
    n: int
    centre: np.ndarray      # the mean's whole part by dimension
    rest: np.ndarray        # n times what the mean exceeds it by
    axes: np.ndarray        # unit eigenvectors as columns, by falling eigenvalue
    values: np.ndarray      # their eigenvalues
    total: float            # the sum of all eigenvalues

    def has_variance(self) -> np.ndarray:
        return self.values > self.total * len(self.centre) * np.finfo(float).eps

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        scale = np.where(self.has_variance(), self.values, np.inf) ** -0.5
        return ((vectors - self.centre) - self.rest.astype(np.float64) / self.n) @ (self.axes * scale)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """For each vector, the summed squares of n times its distance from the mean."""
        away = vectors - self.centre
        largest = self.n * (int(np.abs(away).max(initial=0)) + 1)
        kind = np.int64 if len(self.centre) * largest ** 2 < 1 << 62 else object
        away = away.astype(kind) * self.n - self.rest.astype(kind)
        return [int(x) for x in (away ** 2).sum(1)]


def _sound(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    sound = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & finite)
    return sound.where(F.size("embedding") > 0)


def fit_whitening(sound: DataFrame, length: int, components: int) -> Whitening:
    """Fit to all rows of ``sound`` (``vec_id``, ``embedding`` of ``length`` numbers)."""
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sums = whole_vectors(batch, length).sum(0)
                yield pa.record_batch([np.arange(length), np.full(length, len(batch)), sums],
                                      ["dimension", "rows", "total"])

    sums = (sound.mapInArrow(add_up, "dimension long, rows long, total long").groupBy("dimension")
            .agg(F.sum("rows"), F.sum(F.col("total").cast("decimal(38,0)"))).orderBy("dimension").collect())
    n, totals = sums[0][1], [int(row[2]) for row in sums]
    centre = np.array([total // n for total in totals])
    rest = [total % n for total in totals]

    def add_squares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = None
        for batch in batches:
            own = [part.astype(object) for part in pair_squares(whole_vectors(batch, length) - centre)]
            squares = own if squares is None else [a + b for a, b in zip(squares, own)]
        for first, row in enumerate(squares or []):
            yield pa.record_batch([pa.array([first] * len(row)), pa.array(range(first, length)),
                                   pa.array([str(x) for x in row]).cast(pa.decimal128(38, 0))],
                                  ["first", "second", "squares"])

    pairs = (sound.mapInArrow(add_squares, "first long, second long, squares decimal(38,0)")
             .groupBy("first", "second").agg(F.sum("squares")).collect())
    # The squares were centred at whole numbers. What is left of the mean is taken off exactly.
    squares = {(i, j): n * n * int(s) - n * (rest[i] + (rest[j] if i != j else 0)) ** 2 for i, j, s in pairs}
    covariance = np.empty((length, length))
    for (i, j), both in squares.items():
        twice = 2 * both if i == j else both - squares[i, i] - squares[j, j]
        covariance[i, j] = covariance[j, i] = twice / (2 * n ** 3)
    values, axes = np.linalg.eigh(covariance)
    falling = np.argsort(-values, kind="stable")[:components]
    return Whitening(n, centre, np.array(rest, object), axes[:, falling], np.maximum(values[falling], 0),
                     float(np.trace(covariance)))


def identity_error(sound: DataFrame, length: int, whitening: Whitening) -> float:
    """The largest entry of the whitened rows' own covariance less the identity."""
    def add_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whitening.apply(whole_vectors(batch, length))
            products = np.column_stack([np.ones(len(rows)), rows]).T @ rows
            yield pa.record_batch([np.arange(products.size), products.ravel()], ["place", "total"])

    sums = (sound.mapInArrow(add_products, "place long, total double").groupBy("place")
            .agg(F.sum("total")).orderBy("place").collect())
    products = np.array([row[1] for row in sums]).reshape(-1, len(whitening.values)) / whitening.n
    covariance = products[1:] - np.outer(products[0], products[0])
    return float(np.abs(covariance - np.diag(whitening.has_variance().astype(float))).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's first ``components`` whitened components, one row for each.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers. Every number ``c`` counts as
    ``floor(64 * c)``. Components go by falling variance from 1 on, as far as there are dimensions.
    ``n`` is how many vectors took part, all of which the components are fitted to; ``deviation``
    sums up, over all dimensions, the squares of ``n`` times the vector's distance from the mean;
    ``explained`` is the component's share of all variance, and ``identity_error`` says how far the
    covariance of all whitened vectors is from the identity.

    Vectors that are NULL or empty, hold a NULL or non-finite number, or have another length than
    most take no part. Repeated rows count as often as they occur. A component without variance is 0
    everywhere and left out of ``identity_error``. Other columns are ignored; an empty table gives
    an empty result. The driver holds one number for each pair of dimensions.
    """
    sound = _sound(vectors)
    length = sound.agg(F.mode(F.size("embedding"))).first()[0]
    if length is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    sound = sound.where(F.size("embedding") == length)
    whitening = fit_whitening(sound, length, components)
    error = identity_error(sound, length, whitening)
    count = len(whitening.values)
    explained = whitening.values / whitening.total if whitening.total else whitening.values

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_vectors(batch, length)
            each = np.repeat(np.arange(len(batch)), count)
            deviations = pa.array([str(x) for x in whitening.deviations(whole)], pa.string())
            yield pa.record_batch([
                batch.columns[0].cast(pa.int64()).take(pa.array(each)),
                np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch)),
                np.full(len(each), whitening.n), deviations.cast(pa.decimal128(38, 0)).take(pa.array(each)),
                whitening.apply(whole).ravel(), np.tile(explained, len(batch)), np.full(len(each), error)],
                [field.split()[0] for field in WHITENED.split(", ")])

    return sound.mapInArrow(rows, WHITENED)


def whitened_embeddings(spark, sf_dir: str) -> DataFrame:
    """The whitened embeddings of a folder. A deviation too large for a long is NULL."""
    whitened = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation as long)"))
