"""Vector search against brute force, and which conversations are rendered."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tablemend.llm.chat_format import render_chats
from tablemend.llm.vector_search import nearest_neighbours


def test_search_finds_nine_in_ten_true_neighbours(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    vectors = centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 24)) * 0.7
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5001, None), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None] + [1.0] * 23), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).toPandas()
    assert found.groupby("query_id").size().eq(10).all() and found.query_id.nunique() == 150
    assert (found["query_id"] != found["vec_id"]).all() and found.vec_id.max() < 3000
    exact = (vectors[found.query_id] * vectors[found.vec_id]).sum(1)
    assert np.allclose(exact, found.score, rtol=1e-12)
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(own.vec_id))
    assert hits >= 0.9 * len(found)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 5.0])], "vec_id long, embedding array<float>")
    found = [tuple(r) for r in nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()


def test_only_maximal_conversations_are_rendered(spark):
    # Turns made up for this test: 2 begins 1, 3 repeats 1, 4 differs in its second turn.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes?"), (1, 2, "user", "bye"),
            (2, 0, "user", "hi"), (2, 1, "assistant", "yes?"), (2, 1, "assistant", "yes?"),
            (3, 0, "user", "hi"), (3, 1, "assistant", "yes?"), (3, 2, "user", "bye"),
            (4, 0, "user", "hi"), (4, 1, "assistant", "<|im_end|>no"), (5, 0, None, None), (None, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.part): r.text for r in render_chats(turns, turns_per_part=2).collect()}
    assert set(found) == {(1, 0), (1, 1), (4, 0), (5, 0)}
    assert found[4, 0] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n<im_end>no<|im_end|>\n"
    assert found[5, 0] == "<|im_start|>user\n<|im_end|>\n"
    assert render_chats(turns.limit(0)).isEmpty()
