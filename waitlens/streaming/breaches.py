"""Watch facts as they arrive: one alert for every series and year whose median wait exceeds its clinical target.

Two streaming queries read the facts. One raises an alert when the first breach of a series and year arrives, and never again.
The other keeps each alert's earliest breach and worst wait. Both values are extremes, so the order of arrival, the batch sizes
and restarts don't change them, and late facts count however late they are. Spark keeps one small state row per alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waitlens import schema as S
from waitlens.operators.compliance import target_waits
from waitlens.sources.warehouse import DETAIL_SQL, Warehouse

ALERT = ("province_name", "reporting_level", "region_name", "procedure_name", "data_year")
RAISED, EXTREMES = "raised_alerts", "alert_extremes"
EXTREMES_SCHEMA = ("province_name string, reporting_level string, region_name string, procedure_name string, data_year int, "
                   "benchmark_target int, first_breach_at timestamp_ntz, worst_wait decimal(10,2)")


def breaches(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """The median waits among ``facts`` that are above their procedure's target."""
    rows = wh.detail(facts).join(target_waits(wh.spark), "procedure_name")
    return rows.where((F.col("metric_name") == S.P50) & (F.col("indicator_result") > F.col("benchmark_target"))).select(
        *ALERT, "benchmark_target", "created_at", "indicator_result")


def start_breach_watch(wh: Warehouse, landing_dir: str, target_root: str, files_per_trigger: int = 100,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Start both queries over the fact files in ``landing_dir``; progress is kept under ``target_root``.

    With ``available_now`` they stop once all files are read. A later start resumes there.
    """
    facts = wh.spark.readStream.schema(S.FACT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    found = breaches(wh, facts)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target_root}/{EXTREMES}/batch={batch_id}")

    extremes = found.groupBy(*ALERT, "benchmark_target").agg(F.min("created_at").alias("first_breach_at"),
                                                             F.max("indicator_result").alias("worst_wait"))
    first = found.dropDuplicates(list(ALERT)).select(*ALERT, F.col("indicator_result").alias("wait"), "benchmark_target")

    def started(writer: DataStreamWriter, name: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{target_root}/progress/{name}")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

    return [started(first.writeStream.format("parquet").option("path", f"{target_root}/{RAISED}"), RAISED),
            started(extremes.writeStream.outputMode("update").foreachBatch(keep), EXTREMES)]


def breach_alerts(spark: SparkSession, target_root: str) -> DataFrame:
    """All alerts so far: the earliest breach, the worst wait and how far it is over the target."""
    parts = spark.read.schema(EXTREMES_SCHEMA).parquet(f"{target_root}/{EXTREMES}")
    whole = parts.groupBy(*ALERT, "benchmark_target").agg(F.min("first_breach_at").alias("first_breach_at"), F.max("worst_wait").alias("worst_wait"))
    return whole.select(*ALERT, "first_breach_at", "worst_wait",
                        (F.col("worst_wait") - F.col("benchmark_target")).cast("decimal(10,2)").alias("days_over_target"))


BREACH_ALERTS_SQL = f"""
SELECT province_name, reporting_level, region_name, procedure_name, data_year, min(created_at), max(indicator_result),
       max(indicator_result) - max(target)
FROM (SELECT *, map({list(S.TARGET_WAIT_DAYS)}, {list(S.TARGET_WAIT_DAYS.values())})[procedure_name] AS target FROM ({DETAIL_SQL}))
WHERE metric_name = '50th Percentile' AND indicator_result > target GROUP BY ALL
"""
