import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs; all of them made up for the tests."""
    def make(*rows, lang=None):
        return spark.createDataFrame([(i, t, lang, "web", "x") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, "
                                     "row_id string")
    return make
