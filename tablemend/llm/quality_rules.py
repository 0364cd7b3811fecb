"""Quality rules for documents, judged together with the record of the host they come from.

Each document is held against a few rules. A host's share of failures says how far its other
documents can be trusted, but hosts with few documents have unreliable shares, so these are
drawn towards the average by a beta prior fitted to all hosts. Documents of a host that
fails more often than hosts usually do must pass the strict rules too; elsewhere only the base
rules and those against symbols decide, which no clear junk passes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.llm.text_arrays import WHITESPACE, SpanHasher, combine, map_texts, mix, word_spans

FEATURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
            "n_repeat_words long, n_symbol_words long")
VERDICTS = ["base_failed", "symbol_junk", "strict_failed", "host_rate", "kept"]
#: A host that fails in more than this share of its documents is poor even if most others are too.
MOSTLY_FAILED = 0.5
#: Rates of up to so many hosts, a few MB, go to every task, so that texts needn't be shuffled to them.
BROADCAST_HOSTS = 100_000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CHARACTER = (np.arange(256) & 0xC0 != 0x80) & ~WHITESPACE


def text_features(texts: list[bytes]) -> list[np.ndarray]:
    """The columns of ``FEATURES`` for some whole texts."""
    data, starts, ends, first = word_spans(texts)
    bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[at[1:]] - sums[at[:-1]]

    windows = combine(SpanHasher(data).spans(starts, ends), 3)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    inside = np.flatnonzero(text_of[2:] == text_of[:len(windows)])
    keys = mix(windows[inside] ^ mix(text_of[inside].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = inside[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] \
        if len(order) else inside
    repeated = np.zeros(len(starts), bool)
    for k in range(3):
        repeated[again + k] = True

    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data], dtype=np.int64)])
    alone = symbols[ends] - symbols[starts] == ends - starts

    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    return [np.diff(first), per_text(_CHARACTER[data], bounds), per_text(_SYMBOL[data], bounds),
            [len(x) for x in lines], [len(x) - len(set(x)) for x in lines], per_text(repeated, first),
            per_text(alone, first)]


def base_failed() -> Column:
    """Under 50 words, or over half of them in repeated three-word windows."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def symbol_junk() -> Column:
    """More symbols than words, or over a fifth of the words made of symbols alone."""
    return F.expr("n_symbols > n_words or 5 * n_symbol_words > n_words")


def strict_failed() -> Column:
    """Unusual word lengths, many symbols, or many repeated lines or words."""
    return F.expr("word_chars < 2.5 * n_words or word_chars > 12 * n_words "
                  "or 10 * n_symbols > n_words "
                  "or (n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines) "
                  "or 10 * n_repeat_words > 3 * n_words")


def host_rates(features: DataFrame, host: str) -> DataFrame:
    """``(host, host_rate, poor_host)``: each host's shrunk share of documents that fail a rule.

    The beta prior has the mean and the spread of the hosts' own shares, less the spread
    that chance alone gives to shares of few documents. A host is poor if its share is over a
    standard deviation of the prior above the mean; where hosts don't differ, none is.
    """
    hosts = (features.where(F.col(host).isNotNull())
             .groupBy(F.col(host).alias("host"))
             .agg(F.count("*").alias("n"),
                  F.count_if(F.col("base_failed") | F.col("symbol_junk") | F.col("strict_failed"))
                  .alias("failed")))
    share = F.col("failed") / F.col("n")
    prior = hosts.agg(F.avg(share).alias("mean"), F.var_pop(share).alias("spread"),
                      F.avg(1 / F.col("n")).alias("noise")).first()
    mean = min(max(prior["mean"] or 0.0, 1e-3), 1 - 1e-3)
    chance = mean * (1 - mean)
    spread = min(max((prior["spread"] or 0.0) - chance * (prior["noise"] or 0.0), 1e-4 * chance),
                 0.5 * chance)
    weight = chance / spread - 1
    rate = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    return hosts.select("host", rate.alias("host_rate"),
                        (rate > min(mean + spread ** 0.5, MOSTLY_FAILED)).alias("poor_host"))


def judge_documents(docs: DataFrame, host: str = "source", carried: list[str] | None = None) -> DataFrame:
    """Measure every whole text and decide which documents to keep.

    Returns the ``carried`` columns (all of ``docs`` unless given), the columns of
    ``FEATURES``, ``base_failed``, ``symbol_junk``, ``strict_failed``, ``host_rate`` and ``kept``; columns
    of ``docs`` with these names are replaced. A NULL text counts as empty and fails. Documents
    without a host are judged by the base and symbol rules alone (``host_rate`` is NULL). Repeated rows
    are judged and counted one by one. An empty table gives an empty result.
    """
    carried = docs.columns if carried is None else carried
    # The host column travels under a name of its own, in case a feature has the same name.
    docs = docs.withColumn("_host", F.col(f"`{host}`"))
    carried = [c for c in carried if c not in VERDICTS]

    def features(columns: list[str]) -> DataFrame:
        return (map_texts(docs, [*columns, "_host"], text_features, FEATURES)
                .withColumns({"base_failed": base_failed(), "symbol_junk": symbol_junk(),
                              "strict_failed": strict_failed()}))

    # Texts are measured a second time rather than shuffled or stored with their features.
    rates = host_rates(features([]), "_host").withColumnRenamed("poor_host", "_poor").checkpoint()
    if rates.count() <= BROADCAST_HOSTS:
        rates = F.broadcast(rates)
    judged = features(carried)
    poor = F.coalesce("_poor", F.lit(False))
    return (judged.join(rates, judged["_host"] == rates["host"], "left").drop("_host", rates["host"])
            .withColumn("kept", ~F.col("base_failed") & ~F.col("symbol_junk")
                        & ~(poor & F.col("strict_failed"))).drop("_poor"))


def host_judged_quality(spark, sf_dir: str) -> DataFrame:
    """Quality features and verdict for every document of a folder, with sources as hosts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge_documents(docs, carried=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "symbol_junk", "strict_failed", "host_rate")
