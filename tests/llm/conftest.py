import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, size long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table whose extra column clashes with names that the jobs use."""

    def build(*rows: tuple):
        full = [(*row, *(None, "s", 7)[len(row) - 2 :])[:5] for row in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


def rows_of(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())
