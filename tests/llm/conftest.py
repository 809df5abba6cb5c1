import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts or (doc_id, text, source) rows."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "a") for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, very long, repeated and non-ASCII texts, made up for the tests."""
    return [
        None,
        "",
        "   \n\t",
        "one",
        "two words",
        " leading  double   spaces\n next line \r\n",
        "Ünïcode wörds — und 漢字 emoji 😀 mixed with plain text",
        "word " * 30_000,
        "x" * 200_000,
        "same text twice, with a few words more",
        "same text twice, with a few words more",
        "special <|endoftext|> inside a<|endoftext|>b",
        "it's they'll we'd 'quoted' don't  '  s",
        "tab\tseparated\x1cvalues and wide spaces",
    ]
