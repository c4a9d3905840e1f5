"""Small tables that the tests of this folder build for themselves."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text, source) rows."""

    def build(rows):
        rows = [x if isinstance(x, tuple) else (at, x, "a") for at, x in enumerate(rows)]
        data = [(doc_id, text, None, source, None if text is None else len(text)) for doc_id, text, source in rows]
        return spark.createDataFrame(data, SCHEMA)

    return build


#: Made-up texts that are awkward on purpose.
ODD_TEXTS = [None, "", "  \n\t ", "one", "a b", "Été ñandú 漢字 🙂", "x" * 5000, "same words here", "same words here", "word " * 30_000, "a\r\n\r\nb\x1fc"]


@pytest.fixture
def odd_documents(documents):
    rows = [(at, x, ["a", None, "b"][at % 3]) for at, x in enumerate(ODD_TEXTS)]
    return documents([*rows, rows[4], (None, "no id at all", "a")])
