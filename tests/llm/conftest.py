import pytest

# Made-up rows that every text operator must survive: null, empty, blank, repeated and tiny texts, and a very long one.
ODD_TEXTS = [None, "", " \t\n", "one", "One", "one", "a b", "Ünï côdé 漢字 x", "word " * 5000, "x" * 50_000, "\n\n\n", "0 " * 40]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with null properties, and columns whose names operators use themselves."""
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", i, i, i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id long, n long, weight int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
