"""Rows for the text operators, built by the tests."""

import pytest

from tests.conftest import scratch_dir, spark

# Made-up texts for the tests: nulls, blanks, control and special strings,
# scripts without white space, repeated rows and one very long text.
ODD_TEXTS = [
    None, "", " \n\t", "The ant, the ant and THE ant.", "The ant, the ant and THE ant.", "a\x1cb \x1d c d　e",
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>", "ΑΣ Σ İstanbul ǅ", "été ́x", "日本語テキスト 한국어 😀😀",
    "they're it's I'd 12345 १२३", "a" * 500, "=-=-=" * 40, "long words of many kinds, " * 3000,
]


@pytest.fixture
def odd_documents(spark):
    rows = [(i if i else None, t, "en", "s", i) for i, t in enumerate(ODD_TEXTS)] + [(5, ODD_TEXTS[5], "en", "s", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length string, n_tokens long")
