import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Small tables with nulls, repeated rows and repeated texts."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Texts made up for the tests: null, empty, blank, very long, repeated, and rows without an id; with
    extra columns whose names the operators use themselves."""
    long = " ".join(f"word{i % 977} and the {i}" for i in range(60_000))
    rows = [
        (1, None, None),
        (2, "", "en"),
        (3, " \n\t ", "en"),
        (4, long, "en"),
        (5, "the cat sat on the mat and looked at the other cat that sat there", "en"),
        (5, "the cat sat on the mat and looked at the other cat that sat there", "en"),
        (6, "THE CAT sat on the mat and looked at the other cat that sat there", None),
        (None, "la maison est dans la rue et le chat est sur le toit de la maison", "fr"),
        (8, "éè \U0001f600 12 %% 3 4 ok", "fr"),
    ]
    rows = [(i, t, lang, "x", 0, [1]) for i, t, lang in rows]
    schema = "doc_id long, text string, lang string, fp string, n_words int, spans array<int>"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def no_rows(odd_rows):
    return odd_rows.limit(0)
