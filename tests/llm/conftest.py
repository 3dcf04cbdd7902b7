from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(autouse=True)
def workers_find_the_library(spark):
    spark.sparkContext.environment.setdefault("PYTHONPATH", ROOT)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and white-space texts, repeats, a long text, and columns with clashing names."""
    letters = "abcdefghij"
    text = " ".join(letters[i % 10] + letters[i * 7 % 10] + letters[i // 10 % 10] for i in range(60))
    rows = [
        (1, text), (2, text), (2, text), (3, text + " more"), (4, None), (5, ""), (6, " \n\t "), (None, text), (None, None),
        (7, "one"), (8, "One"), (9, "word " * 30_000), (10, "password=hunter2hunter2 é token: x"),
    ]
    kinds = "doc_id long, text string, score string, predicted int, label int, node string, rank int"
    return spark.createDataFrame([(*r, "s", None, 3, "n", 1) for r in rows], kinds)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
