import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds small tables of texts; extra columns carry names that operators use inside."""

    def build(texts, **columns):
        rows = [(i, t, "en", "web", 0, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, row string")

    return build
