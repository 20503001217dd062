"""Small document tables with the rows that break careless code."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made-up texts: nulls, empty and blank ones, ties, control characters, several scripts, one very long text.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "one", "a  b   c ", " x \n y\t z", "Ça va? Été à l'œuvre, İstanbul.", "日本語 テスト 123",
             "<|endoftext|> </s> \x00 \x01 end", "same words again " * 30, "x" * 5000, "word " * 20000, "😀 🎉 tail\r\n"]


def documents(spark, texts, ids=None):
    rows = [(i, t, None, None, None) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """The odd texts, with a null id, a repeated id and a repeated row."""
    ids = list(range(len(ODD_TEXTS))) + [None, 3, 4]
    return documents(spark, [*ODD_TEXTS, "no id", "id of another text", "one"], ids)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
