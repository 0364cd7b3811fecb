"""Small made-up texts with odd rows, shared by the tests of the corpus jobs."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Rows (doc_id, text): near and exact copies, shared passages, empty, NULL and long texts."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage, rows = prose(60), []
    for i in range(60):
        own = prose(rng.randint(1, 150)).split(" ")
        rows.append((10 * i, " ".join(own)))
        if i % 3 == 0:
            own[rng.randrange(len(own))] = "Changed!"
            rows.append((10 * i + 1, " ".join(own)))
        if i % 4 == 0:
            rows.append((10 * i + 2, f"{prose(20)}\n{passage}\n{prose(9)} <|endoftext|>   it's 12"))
    return rows + [(7001, None), (7002, ""), (7003, " \n\t"), (7004, "one"), (7005, "ONE"), (None, "no id"),
                   (20, rows[0][1]), (7008, rows[0][1]), rows[3], rows[3],
                   # A second text under the id of a copy, and a near copy of another document itself.
                   (7008, max(t for _, t in rows if len(t) > 700) + " more"), (7006, "x" * 900), (7007, prose(4000))]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table, with extra columns whose names the jobs use themselves."""
    rows = [(i, t, "en", "host", True, "extra") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept boolean, "
                                       "score string").repartition(3).checkpoint()


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
