"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of the letters in its words. A text gets
the language whose model gives it the lowest cross-entropy per letter. What that is worth is
calibrated on documents that the models haven't counted: a text whose cross-entropy is far
above what is usual for its language and length is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemend.llm.text_arrays import map_texts

ORDER = 4
DISCOUNT = 0.75
#: Bytes of text that a language's model is fitted to at most, about.
SAMPLE_BYTES = 3_000_000
#: Documents that each language is fitted to at least, if it has them, and calibrated on at least.
LEAST_DOCUMENTS = 8
#: Texts this many standard deviations above the usual cross-entropy are rejected.
REJECT_DEVIATIONS = 8.0
_SPACE = 32


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' letters, each packed with the up to three before it in its word.

    Letters are lower-cased and take 16 bits each; other characters end a word, which counts
    as one more letter. Also returns each text's first gram number, and the total at the end.
    """
    words = [t.decode("utf-8", "replace").lower() for t in texts]
    points = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le", "replace"), np.uint32)
    letter = _letter_table()[points]
    after = np.concatenate([[False], letter[:-1]])
    kept = letter | after
    ends = np.cumsum([len(w) + 1 for w in words])
    first = np.concatenate([[0], np.cumsum(kept)[ends - 1]]) if texts else np.zeros(1, np.int64)
    codes = np.where(letter, (points & 0xFFFF) ^ (points >> 16) * 40503 & 0xFFFF, _SPACE)[kept].astype(np.uint64)
    grams, open_ = codes.copy(), np.ones(len(codes), bool)
    for k in range(1, ORDER):
        earlier = np.concatenate([np.full(min(k, len(codes)), _SPACE, np.uint64), codes[:-k]])
        grams |= np.where(open_, earlier, np.uint64(0)) << np.uint64(16 * k)
        open_ &= earlier != _SPACE
    return grams, first


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LetterModel:
    """Interpolated Kneser-Ney probabilities over sorted arrays of packed grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, letters: int):
        self.letters, self.levels = letters, []
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order].astype(np.float64)
        for k in range(ORDER, 0, -1):
            history = grams >> np.uint64(16)
            histories, at = np.unique(history, return_inverse=True)
            total = np.bincount(at, counts)
            self.levels.append((grams, counts, histories, total, DISCOUNT * np.bincount(at) / total))
            # A shorter gram counts once for each letter found before it.
            grams, counts = np.unique(grams & np.uint64((1 << 16 * (k - 1)) - 1), return_counts=True)
            counts = counts.astype(np.float64)

    def probability(self, grams: np.ndarray) -> np.ndarray:
        out = np.full(len(grams), 1 / self.letters)
        for k, (keys, counts, histories, total, rest) in enumerate(reversed(self.levels), 1):
            part = grams & np.uint64((1 << 16 * k) - 1)
            at, seen = _find(keys, part)
            over, known = _find(histories, part >> np.uint64(16))
            own = np.where(seen, counts[at] - DISCOUNT, 0) / total[over]
            out = np.where(known, own + rest[over] * out, out)
        return out


@dataclass
class LanguageModels:
    """Models of all languages; ``table`` has the cost in bits of every gram any of them has seen."""

    languages: list[str]
    models: list[LetterModel]
    grams: np.ndarray
    table: np.ndarray
    usual: dict[str, tuple[float, float, float]]

    def costs(self, grams: np.ndarray) -> np.ndarray:
        at, seen = _find(self.grams, grams)
        out = self.table[at]
        if not seen.all():
            rare, back = np.unique(grams[~seen], return_inverse=True)
            out[~seen] = self._bits(rare)[back]
        return out

    def _bits(self, grams: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(m.probability(grams)) for m in self.models], 1).astype(np.float32)

    def identify(self, texts: list[bytes]) -> list:
        grams, first = letter_grams(texts)
        sizes = np.diff(first)
        costs = np.zeros((len(texts), len(self.languages)))
        if len(grams) and self.languages:
            full = sizes > 0
            costs[full] = np.add.reduceat(self.costs(grams), first[:-1][full], axis=0, dtype=np.float64)
        names, scores, entropies, rejected = [], [], [], []
        for size, row in zip(sizes.tolist(), costs):
            if not size or not self.languages:
                names.append("und"), scores.append(0.0), entropies.append(None)
                rejected.append(bool(self.languages))
                continue
            rates = row / size
            best = int(rates.argmin())
            # Neighbouring letters tell much the same, so a letter counts a quarter.
            scores.append(float(1 / np.exp2((rates[best] - rates) * min(size, 400) / 4).sum()))
            names.append(self.languages[best])
            entropies.append(float(rates[best]))
            mean, base, short = self.usual.get(names[-1], (0.0, np.inf, 0.0))
            rejected.append(bool(rates[best] > mean + REJECT_DEVIATIONS * np.sqrt(base + short / size)))
        return [names, scores, sizes, entropies, rejected]


PREDICTED = "lang_pred string, score double, n_letters long, entropy double, rejected boolean"


def fit_language_models(docs: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> LanguageModels:
    """Fit a model for each value of ``lang`` to documents with ``doc_id``, ``text`` and ``lang``.

    Each language is fitted to about ``sample_bytes`` of text, or all it has: documents are
    drawn by a hash. The ``LEAST_DOCUMENTS`` lowest draws of a language are always fitted, long
    ones by their beginning, so that none is left out. A quarter of the others drawn calibrates the
    rejection; a language with too few of them rejects nothing.
    """
    docs = docs.where("lang is not null and text is not null")
    sizes = docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("drawn"), "doc_id", "text"), 11) / float(1 << 53)
    lowest = (docs.select("lang", draw.alias("draw"))
              .withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
              .where(F.col("nth") <= LEAST_DOCUMENTS).groupBy("lang").agg(F.max("draw").alias("lowest")))
    rate = F.lit(float(sample_bytes)) / F.greatest(F.col("bytes"), F.lit(1))
    # One row for each language, as many as there are models; so texts needn't be shuffled.
    beginning = F.substring("text", 1, max(1, sample_bytes // LEAST_DOCUMENTS))
    drawn = (docs.join(F.broadcast(sizes.join(lowest, "lang")), "lang")
             .where((draw < rate) | (draw <= F.col("lowest")))
             .select("lang", F.when(draw < rate, F.col("text")).otherwise(beginning).alias("text"),
                     ((draw >= 0.75 * F.least(rate, F.lit(1.0))) & (draw > F.col("lowest"))).alias("aside"))
             .checkpoint())
    grams = _gram_counts(drawn.where("not aside")).toPandas()
    letters = len(np.unique(grams["gram"].to_numpy().astype(np.uint64) & np.uint64(0xFFFF))) + 1
    languages, models = [], []
    for lang, own in grams.groupby("lang"):
        languages.append(lang)
        models.append(LetterModel(own["gram"].to_numpy().astype(np.uint64), own["n"].to_numpy(), letters))
    fitted = LanguageModels(languages, models, np.zeros(1, np.uint64), np.zeros((1, len(models)), np.float32), {})
    if languages:
        fitted.grams = np.unique(grams["gram"].to_numpy().astype(np.uint64))
        fitted.table = fitted._bits(fitted.grams)
        fitted.usual = _calibrated(identify_language(drawn.where("aside"), fitted, ["lang"]))
    return fitted


def _gram_counts(docs: DataFrame) -> DataFrame:
    """Counts of each language's grams; bounded by the size of the sample."""
    def count(texts: list[bytes]) -> list:
        rows = []
        grams, first = letter_grams(texts)
        for a, b in zip(first[:-1], first[1:]):
            keys, n = np.unique(grams[a:b], return_counts=True)
            rows.append([{"gram": int(k), "n": int(c)} for k, c in zip(keys.astype(np.int64), n)])
        return [rows]

    counted = map_texts(docs, ["lang"], count, "grams array<struct<gram: long, n: long>>")
    return (counted.select("lang", F.inline("grams")).groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _calibrated(judged: DataFrame) -> dict[str, tuple[float, float, float]]:
    """For each language: mean entropy, its variance for long texts, and what short ones add per letter."""
    right = judged.where("lang = lang_pred")
    off = F.pow(F.col("entropy") - F.col("mean"), 2)
    rows = (right.join(right.groupBy("lang").agg(F.avg("entropy").alias("mean")), "lang")
            .groupBy("lang", "mean").agg(F.regr_intercept(off, 1 / F.col("n_letters")).alias("base"),
                                         F.regr_slope(off, 1 / F.col("n_letters")).alias("short"),
                                         F.avg(off).alias("all"), F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_DOCUMENTS).collect())
    return {r["lang"]: (r["mean"], max(r["base"] or 0.0, r["all"], 1e-3), max(r["short"] or 0.0, 5.0))
            for r in rows}


def identify_language(docs: DataFrame, models: LanguageModels, carried: list[str] | None = None) -> DataFrame:
    """Predict the language of every whole text.

    Returns the ``carried`` columns (all unless given), ``lang_pred``, ``score`` (0 to 1, the
    share of the best language in the likelihood), ``n_letters`` (word ends included),
    ``entropy`` (bits per letter) and ``rejected``; columns of ``docs`` with these names are
    replaced. Texts that are NULL or have no letter get ``und``, score 0, and are rejected.
    Without any model all texts get ``und``, and none is rejected.
    Repeated rows are predicted each, ties go to the first language by name, and an empty
    table gives an empty result.
    """
    # The models are as large as the bounded sample allows.
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return map_texts(docs, docs.columns if carried is None else carried,
                     lambda texts: shared.value.identify(texts), PREDICTED)


def held_out(parts: int) -> Column:
    """Whether a document is kept from fitting: one in ``parts``, by the checksum of its id."""
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts
    return F.coalesce(rest == 0, F.lit(True))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The predicted language of every document of a folder, by models of four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    models = fit_language_models(docs.where(~held_out(5)))
    return identify_language(docs, models, ["doc_id"]).select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score", "entropy", "rejected")
