import pytest

SCHEMA = "doc_id long, text string, lang string, start int, id string, host string, token binary, size double"


@pytest.fixture
def odd_docs(spark):
    """Documents made up for the tests: nulls, empty and repeated rows, a very long text, columns with clashing names."""
    rows = [
        (1, "One plain line of text about the harbour and its boats.", "en"),
        (1, "One plain line of text about the harbour and its boats.", "en"),
        (2, None, None),
        (3, "", "en"),
        (None, "A row without an id tells of the same old harbour.", None),
        (None, None, None),
        (4, " \n\t  ", "xx"),
        (5, "?!", None),
        (6, "Ünïcödé 漢字 \U0001f600 word\r\nnext  line", "de"),
        (7, " ".join(f"word{i % 977} is number {i}." for i in range(30_000)), "en"),
    ]
    return spark.createDataFrame([(*r, 7, "x", "y", b"z", 0.5) for r in rows], SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
