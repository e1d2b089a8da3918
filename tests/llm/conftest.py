import itertools

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts; ids count from 0. A second ID column clashes with helper names."""

    def build(texts, extra=True):
        rows = [(i, t, "en", "site", 0 if t is None else len(t)) for i, t in enumerate(texts)]
        df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
        return df.selectExpr("*", "text as id", "text as shard", "n_chars as size") if extra else df

    return build


#: Odd texts made up for the tests: null, empty, blank, repeated, other scripts, control characters.
ODD = [None, "", " ", "\n\t ", "a", "a", "A b", "x" * 3000, "naïve ☃ ▁ 한국어", "\x00 \x1f", "  two  spaces ", "two spaces"]


@pytest.fixture(scope="session")
def odd_texts():
    return list(itertools.chain(ODD, ["word " * 5000]))
