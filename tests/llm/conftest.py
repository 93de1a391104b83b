import pytest

#: Made-up texts for tests: odd white space, repeats, long and empty texts, and characters outside the BMP.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b  c\td\x0be\x0cf\rg\nh", "x\u00a0y z\u2028w", "same line.\nsame line.\n\nsame line.",
    "repeat these five words now repeat these five words now and then repeat these five words",
    "go go go go go go go go", "# * $ % & | < > signs", "🎉 emoji 🎉🎉 and é è ü ß 日本語 日本語", "don't  we'll\n\n\nthey're 12345 67",
    "=" * 3000, "ab" * 4000, " " * 700 + "end ", "<|endoftext|> marker <|startoftext|>", "NUL\x00byte", "e\u0301 combining \u0130stanbul",
    "word " * 5000, "The quick brown fox jumps over the lazy dog. " * 3,
]


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Documents with odd texts, a repeated row, a NULL key and a column that clashes with none of the results."""
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "no key here.", "x")], "doc_id long, text string, source string")


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
