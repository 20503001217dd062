"""Create the star schema: seeded dimensions, an empty fact table partitioned by year and an empty audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens import schema as S

SEED_TIME = dt.datetime(2024, 1, 1)


def seed_dimensions(spark: SparkSession, created_at: dt.datetime = SEED_TIME) -> dict[str, DataFrame]:
    """The four dimensions with ids counting from 1 in seed order."""
    provinces = [(i, code, name, region, pop, created_at, created_at)
                 for i, (code, name, region, pop) in enumerate(S.SEED_PROVINCES, start=1)]
    procedures = [(i, code, name, cat, desc, surgery, created_at)
                  for i, (code, name, cat, desc, surgery) in enumerate(S.SEED_PROCEDURES, start=1)]
    metrics = [(i, code, name, mtype, unit, desc, created_at)
               for i, (code, name, mtype, unit, desc) in enumerate(S.SEED_METRICS, start=1)]
    levels = [(i, code, name, desc) for i, (code, name, desc) in enumerate(S.SEED_LEVELS, start=1)]
    return {
        S.PROVINCES: spark.createDataFrame(provinces, S.DIM_PROVINCES_SCHEMA),
        S.PROCEDURES: spark.createDataFrame(procedures, S.DIM_PROCEDURES_SCHEMA),
        S.METRICS: spark.createDataFrame(metrics, S.DIM_METRICS_SCHEMA),
        S.LEVELS: spark.createDataFrame(levels, S.DIM_LEVELS_SCHEMA),
    }


def dimension_members(dims: dict[str, DataFrame]) -> DataFrame:
    """(dimension, id, name) rows of the four dimensions."""
    parts = [("provinces", S.PROVINCES, "province_id", "province_name"),
             ("procedures", S.PROCEDURES, "procedure_id", "procedure_name"),
             ("metrics", S.METRICS, "metric_id", "metric_name"),
             ("reporting_levels", S.LEVELS, "level_id", "level_name")]
    out = None
    for label, table, id_col, name_col in parts:
        part = dims[table].select(F.lit(label).alias("dimension"), F.col(id_col).cast("bigint").alias("id"),
                                  F.col(name_col).alias("name"))
        out = part if out is None else out.unionByName(part)
    return out


def create_star_schema(spark: SparkSession, root: str, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the seeded dimensions, an empty year-partitioned fact table and an empty audit log under ``root``.

    Returns the seeded members as (dimension, id, name), read back from the
    written tables.
    """
    dims = dims or seed_dimensions(spark)
    for name, df in dims.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([], S.FACT_SCHEMA).write.mode("overwrite").partitionBy("data_year").parquet(
        f"{root}/{S.FACT}.parquet")
    spark.createDataFrame([], S.AUDIT_SCHEMA).write.mode("overwrite").parquet(f"{root}/{S.AUDIT}.parquet")
    written = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in dims}
    return dimension_members(written)
