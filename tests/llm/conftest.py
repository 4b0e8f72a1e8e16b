import pytest

SCHEMA = "doc_id bigint, text string"
# made-up words for the tests: three vocabularies that share nothing
ENGLISH = "the weather in this valley changes every single morning before people wake and walk to work".split()
GERMAN = "der wind über dem stillen wasser dreht sich heute abend noch einmal nach norden zurück".split()


@pytest.fixture()
def docs_of(spark):
    """Build a document table from texts; ids count from 0."""
    def build(texts, extra=None):
        rows = [(i, text, *(() if extra is None else (7, "x"))) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA + ("" if extra is None else f", {extra}"))
    return build


@pytest.fixture()
def odd_texts():
    """Null, empty, blank and very long texts, marks without letters, repeats."""
    return [None, "", " \n\t", "!!! 123", "one", "a\u0000b é\U0001f600", "word " * 60_000, "x" * 200_000, "one", "one"]
