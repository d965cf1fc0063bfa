"""Small document tables for the corpus jobs; all texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(rows, extra=""):
        """rows: (doc_id, text) or (doc_id, text, source) and further values for ``extra``."""
        full = []
        for r in rows:
            doc_id, text, source, *more = (*r, "s") if len(r) == 2 else r
            full.append((doc_id, text, "en", source, None if text is None else len(text), *more))
        return spark.createDataFrame(full, SCHEMA + extra)

    return make
