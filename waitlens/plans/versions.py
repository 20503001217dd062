"""Tables that are replaced as a whole: readers see the old or the new version, never a mixture.

A new version is written completely into its own folder. A small pointer file then names it; adding that one file is the
switch. Earlier versions stay for readers that have begun with them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A unique version name; later ones sort last."""
    return f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def make_current(spark: SparkSession, path: str, version: str) -> None:
    """Add a pointer; earlier ones stay, and readers take the newest, so one is always there."""
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(f"{path}/CURRENT")


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version, or None before the first one."""
    try:
        version = spark.read.text(f"{path}/CURRENT").agg(F.max("value")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return f"{path}/{version}" if version else None


def replace_table(df: DataFrame, path: str, file_format: str = "parquet", **options: object) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path``, switch to it and return it as stored."""
    version, spark = new_version(), df.sparkSession
    df.write.format(file_format).options(**options).save(f"{path}/{version}")
    make_current(spark, path, version)
    return spark.read.schema(df.schema).format(file_format).options(**options).load(f"{path}/{version}")


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a Parquet table, or None before the first one."""
    folder = current_folder(spark, path)
    return spark.read.parquet(folder) if folder else None
