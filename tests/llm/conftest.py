"""Tables of invented rows with the oddities real ones have."""

import pytest
from pyspark.sql import functions as F


@pytest.fixture()
def documents(spark):
    """A function from ``(doc_id, text, source)`` rows to a table with extra columns named like internal ones."""

    def make(rows):
        df = spark.createDataFrame([(i, t, s, "en") for i, t, s in rows], "doc_id long, text string, source string, lang string")
        return df.withColumns({c: F.lit(7) for c in ("_id", "_content", "row", "size", "blob", "start", "findings", "ids")})

    return make


@pytest.fixture()
def odd_rows():
    """Null ids, texts and sources, empty and very long texts, repeated rows and a repeated id. All invented."""
    return [
        (1, "plain words in a row", "a"),
        (1, "plain words in a row", "a"),
        (2, "plain words in a row", "b"),
        (2, "another text under a used id", "b"),
        (None, "no id here", None),
        (None, None, None),
        (3, None, "a"),
        (4, "", ""),
        (5, " \t\n ", "a"),
        (6, "word " * 40_000, "a"),
        (7, "é😀漢" * 20_000, "c"),
    ]
