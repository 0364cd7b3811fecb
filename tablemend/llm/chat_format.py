"""Training text from logged conversations.

Chat logs often hold a conversation many times, saved again after every turn. A conversation
whose turns all begin a longer one is such a snapshot: it is found by its hash among the
hashes of the turn prefixes of the longer ones, and left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 1000


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Each turn's ``position`` from 1 in its conversation, the number of turns in all, and
    the hashes ``h1`` and ``h2`` of the turns up to it.

    Turns are hashed with their positions, so the hash of a prefix is a running XOR.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = [F.col("role").isNull(), F.coalesce("role", F.lit("")), F.col("text").isNull(),
            F.coalesce("text", F.lit(""))]
    return (turns.withColumn("position", F.row_number().over(order))
            .withColumn("h1", F.bit_xor(F.xxhash64(F.lit(1), "position", *said)).over(so_far))
            .withColumn("h2", F.bit_xor(F.xxhash64(F.lit(2), "position", *said)).over(so_far)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that begin no longer one.

    ``turns`` comes from ``numbered_turns``. Of equal conversations the smallest id stays.
    """
    last = turns.groupBy("conv_id").agg(F.max("position").alias("n_turns"))
    prefixes = turns.join(last, "conv_id")
    whole = (prefixes.where("position = n_turns").groupBy("n_turns", "h1", "h2")
             .agg(F.min("conv_id").alias("conv_id")))
    begun = prefixes.where("position < n_turns").select(
        F.col("position").alias("n_turns"), "h1", "h2").distinct()
    return whole.join(begun, ["n_turns", "h1", "h2"], "left_anti").select("conv_id", "n_turns")


def render_chats(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render every maximal conversation of a table ``(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``part``, ``n_turns`` and ``text``. A turn becomes
    ``<|im_start|>role``, a new line, its text and ``<|im_end|>``; these marks inside roles and
    texts lose their bars, so that no turn can forge another. Conversations of over
    ``turns_per_part`` turns take several rows, whose texts follow each other by ``part``.

    Turns go by ``turn``, then role and text. Exact repeats of a turn count once, turns without
    ``conv_id`` belong to no conversation and are left out, a NULL role is rendered as
    ``user`` and a NULL text as empty. Other columns are ignored; an empty table gives an
    empty result.
    """
    numbered = numbered_turns(turns).checkpoint()
    kept = maximal_conversations(numbered)

    def plain(column: str, default: str):
        return F.regexp_replace(F.coalesce(column, F.lit(default)), r"<\|(im_start|im_end)\|>", "<$1>")

    turn = F.concat(F.lit("<|im_start|>"), plain("role", "user"), F.lit("\n"), plain("text", ""),
                    F.lit("<|im_end|>\n"))
    said = F.array_sort(F.collect_list(F.struct("position", turn.alias("said"))))
    return (numbered.join(kept, "conv_id")
            .groupBy("conv_id", F.expr(f"int((position - 1) div {turns_per_part})").alias("part"), "n_turns")
            .agg(F.array_join(F.transform(said, lambda x: x["said"]), "").alias("text"))
            .select("conv_id", "part", "n_turns", "text"))


def training_chats(spark, sf_dir: str) -> DataFrame:
    """The maximal conversations of a folder as training text."""
    return render_chats(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
