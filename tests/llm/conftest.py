import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, spans int, blob int, quality int, shard string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table of ``(doc_id, text)`` rows. Its last columns bear
    names that operators give to their own results."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", "made up", len(t or ""), "x", 1, 2, 3, "y") for i, t in rows], COLUMNS
        )

    return make


@pytest.fixture(scope="session")
def prose():
    """Makes a text of random invented words."""

    def make(seed, words):
        rng = random.Random(seed)
        parts = ["ba", "ke", "lo", "mi", "nu", "ra", "se", "to"]
        text = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)]
        return " ".join(w + "." * (k % 9 == 8) for k, w in enumerate(text))

    return make


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Nulls, empty and blank texts, repeated rows, a very long text, other scripts."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, prose(1, 40)), (5, prose(1, 40)), (None, prose(1, 40)),
        (None, None), (6, prose(2, 30000)), (7, "日本語のテキスト \U0001f600 é"), (8, "a" * 5000), (9, prose(1, 40)),
    ]
