"""Identity of document rows, and their columns' protection from new names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digest_of_row() -> Column:
    """A digest of doc_id and text that tells documents apart, as null and repeated ids occur."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"),
                                  F.coalesce("text", F.lit("")))))


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but the ``used`` ones under private names, and a function that restores the columns.

    A step in between may add columns of any name; the function drops them.
    """
    names = docs.columns
    private = [c if c in used else f"__own_{i}" for i, c in enumerate(names)]
    return docs.toDF(*private), lambda df: df.select(*private).toDF(*names)
