"""The stored star schema: tables by name and the star join every report starts from."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens import schema as S

# Dimensions are fixed reference data (a few dozen rows); a dimension larger
# than this is joined with a shuffle instead of being broadcast.
DIMENSION_BROADCAST_ROWS = 100_000

_SIZE_CHECKS: dict[tuple[str, str], bool] = {}


def fits_broadcast(df: DataFrame, max_rows: int, cache_key: tuple[str, str] | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1 rows)."""
    if cache_key is not None and cache_key in _SIZE_CHECKS:
        return _SIZE_CHECKS[cache_key]
    small = df.limit(max_rows + 1).count() <= max_rows
    if cache_key is not None:
        _SIZE_CHECKS[cache_key] = small
    return small


def broadcast_if_small(df: DataFrame, max_rows: int, cache_key: tuple[str, str] | None = None) -> DataFrame:
    """Hint a broadcast only for a side whose row count was checked; otherwise leave the join to Spark."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, cache_key) else df


class Warehouse:
    """Tables of one warehouse folder (``{root}/{table}.parquet``), or DataFrames given directly."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError(f"no folder for table {name}")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:  # a table without rows has no file to take the schema from
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or name not in S.SCHEMAS:
                raise
            return self.spark.read.schema(S.SCHEMAS[name]).parquet(self.path(name))

    def with_table(self, name: str, df: DataFrame) -> "Warehouse":
        """A copy of this warehouse in which ``name`` reads from ``df``."""
        return Warehouse(self.spark, self.root, {**self._frames, name: df})

    def dimension(self, name: str) -> DataFrame:
        """A dimension table, hinted for broadcast after its size was checked once."""
        df = self.table(name)
        key = None if name in self._frames or self.root is None else (self.spark.sparkContext.applicationId,
                                                                         self.path(name))
        return broadcast_if_small(df, DIMENSION_BROADCAST_ROWS, key)

    @property
    def fact(self) -> DataFrame:
        return self.table(S.FACT)

    @property
    def audit(self) -> DataFrame:
        return self.table(S.AUDIT)

    @property
    def sheet_rows(self) -> DataFrame:
        return self.table(S.SHEET_ROWS)

    def detail(self, fact: DataFrame | None = None) -> DataFrame:
        """Star join: fact rows with province, procedure, metric and reporting-level attributes.

        Inner joins to the four broadcast dimensions, so the fact table is
        scanned once in a single stage and never shuffled; rows whose ids are
        missing from a dimension drop out.
        """
        fact = self.fact if fact is None else fact
        prov = self.dimension(S.PROVINCES).select("province_id", "province_name", "province_code", "region")
        proc = self.dimension(S.PROCEDURES).select("procedure_id", "procedure_name", "procedure_category",
                                                   "is_surgery")
        met = self.dimension(S.METRICS).select("metric_id", "metric_name", "metric_type", "unit_of_measurement")
        lvl = self.dimension(S.LEVELS).select(F.col("level_id").alias("reporting_level_id"),
                                              F.col("level_name").alias("reporting_level"))
        joined = (fact.join(prov, "province_id").join(proc, "procedure_id")
                  .join(met, "metric_id").join(lvl, "reporting_level_id"))
        return joined.select(*DETAIL_COLUMNS)


DETAIL_COLUMNS = ("wait_time_id", "data_year", "province_name", "province_code", "region", "procedure_name",
                  "procedure_category", "is_surgery", "metric_name", "metric_type", "unit_of_measurement",
                  "indicator_result", "data_quality_flag", "reporting_level", "region_name", "created_at",
                  "updated_at")

# The star join in SQL, for checking the operators against another engine.
DETAIL_SQL = """
SELECT f.wait_time_id, f.data_year, p.province_name, p.province_code, p.region,
       pr.procedure_name, pr.procedure_category, pr.is_surgery,
       m.metric_name, m.metric_type, m.unit_of_measurement,
       f.indicator_result, f.data_quality_flag, l.level_name AS reporting_level,
       f.region_name, f.created_at, f.updated_at
FROM fact_wait_times f
JOIN dim_provinces p ON f.province_id = p.province_id
JOIN dim_procedures pr ON f.procedure_id = pr.procedure_id
JOIN dim_metrics m ON f.metric_id = m.metric_id
JOIN dim_reporting_levels l ON f.reporting_level_id = l.level_id
"""
