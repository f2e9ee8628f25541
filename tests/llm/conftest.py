import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A few documents made up for the tests, with odd rows: no text, empty and long texts, copies, no doc_id."""
    rows = [
        (1, "The cat sat on the mat. It's there!", "a"),
        (2, None, "a"),
        (3, "", None),
        (4, "word " * 6000, "b"),
        (5, "The cat sat on the mat. It's there!", "b"),
        (7, "two  spaces\n\n  and <|endoftext|> inside, 12345", "a"),
        (9, "日本語 Ünï\x1ccode ½ ΣΑΣ", None),
        (9, "the same doc_id again", "c"),
        (None, "no doc_id", "c"),
    ]
    # start, length and ids clash with names that operators use themselves.
    return spark.createDataFrame([(*r, 0, "x", None) for r in rows],
                                 "doc_id long, text string, source string, start int, length string, ids binary")
