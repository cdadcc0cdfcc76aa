import pytest

#: Invented sentences in two made-up languages, for tests only.
NORTH = "the river runs under old stone bridges where quiet boats wait for morning light "
SOUTH = "lo fiume corre sotto ponti antichi dove barche ferme aspettano la luce del mattino "


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, empty and blank texts, a long text, a repeated row, and columns with clashing names."""
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "£ … 123 !!"),
            (6, NORTH * 3), (6, NORTH * 3), (7, NORTH * 2000), (None, NORTH), (8, "x" * 50_000),
            (9, "\U0001F600 " + SOUTH)]
    extra = ", ".join(f"{c} string" for c in EXTRA)
    return spark.createDataFrame([(i, t, *["?"] * len(EXTRA)) for i, t in rows],
                                 f"doc_id bigint, text string, {extra}")


EXTRA = ["id", "key", "lang", "score", "fingerprint", "component_id", "item_id", "n_tokens", "rate",
         "copies", "first", "places", "halves", "posterior", "seeds", "start", "toxic", "quality"]


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
