import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, score double"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table; its last two columns have names that operators use for their own."""
    def make(*texts, first=0, sources=("a", "b", None)):
        rows = [(first + i, t, "en", sources[i % len(sources)], None if t is None else len(t), "kept", 0.5)
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizer():
    from mailsieve.llm.queries import default_tokenizer

    return default_tokenizer()
