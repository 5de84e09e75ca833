import pytest

#: Rows that operators must survive: null, empty, blank, very long, repeated and tied texts; made up for the tests.
LONG = "word " * 60_000 + "end."
ROWS = [
    (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", "a"), (4, "12 ?! 34", None, "b"), (5, LONG, "en", "b"),
    (6, "The quick brown fox.\nIt runs.", "en", None), (6, "The quick brown fox.\nIt runs.", "en", None),
    (7, "The quick brown fox.\nIt runs.", "de", "a"), (None, "No id here", "fr", "c"), (8, "Élan vital été", "fr", ""),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents with extra columns named like results of the operators."""
    schema = "doc_id long, text string, lang string, source string, size int, shard int, score string, kept int, m int"
    return spark.createDataFrame([(*r, 0, 0, "", 0, 0) for r in ROWS], schema)


@pytest.fixture(scope="session")
def none(odd):
    return odd.limit(0)
