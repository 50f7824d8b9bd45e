import pytest

COLUMNS = "doc_id long, text string, source string, size int, words string, key string, secrets string, label int"


@pytest.fixture(scope="session")
def corpus(spark):
    """Build documents from (doc_id, text[, source]) tuples, with extra columns whose names operators may use themselves."""

    def build(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "web", 1, "w", "k", "s", 7) for r in rows]
        return spark.createDataFrame(full, COLUMNS)

    return build
