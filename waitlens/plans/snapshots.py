"""Refresh of the stored trend and dashboard snapshots, logged in the audit table."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.operators.dashboard import dashboard_summary
from waitlens.operators.series import ORDER_KEYS, SERIES_KEYS, provincial_points, three_point_trends
from waitlens.plans.versions import make_current, new_version, read_current
from waitlens.sources.warehouse import Warehouse

TRENDS, SUMMARY = "wait_time_trends_snapshot", "dashboard_summary"
REFRESH_SOURCE = "materialized_view_refresh"

# The trends are stored in this many parts, each with whole series, and only changed parts are renewed.
SERIES_PARTS = 64
PARTS_SCHEMA = "part bigint, points bigint, checksum decimal(38,0), folder string"
TRENDS_SCHEMA = ("province_name string, procedure_name string, metric_name string, data_year int, reporting_level string, "
                 "region_name string, current_value decimal(10,2), previous_year_value decimal(10,2), "
                 "two_years_ago_value decimal(10,2), yoy_change_percent double, trend_direction string")


def snapshot_path(root: str, name: str) -> str:
    """Readers resolve a snapshot through its pointer file, which names the current version folder."""
    return f"{root}/{name}"


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current version of a stored snapshot, or None before the first refresh."""
    current = read_current(spark, snapshot_path(root, name))
    if name != TRENDS or current is None:
        return current
    folders = [f"{snapshot_path(root, name)}/{r.folder}" for r in current.select("folder").collect()]
    return spark.read.parquet(*folders) if folders else spark.createDataFrame([], TRENDS_SCHEMA)


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(SERIES_PARTS)))


def _write_trends(spark: SparkSession, wh: Warehouse, path: str, version: str) -> None:
    """Write the parts whose points changed since the current version, and the new version's list of all parts.

    A part has changed when the number or the checksum of its points has. The checksum adds up a 64-bit hash of every
    point, so it needs no shuffle of the points and any order of loading gives the same.
    """
    points = _with_part(provincial_points(wh))
    point = F.xxhash64(*SERIES_KEYS, *ORDER_KEYS, F.col("indicator_result"), F.col("region_name").isNull())
    found = points.groupBy("part").agg(F.count(F.lit(1)).alias("points"),
                                       F.sum(point.cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum")).collect()
    current = read_current(spark, path)
    stored = {} if current is None else {(r.part, r.points, r.checksum): r.folder for r in current.collect()}
    changed = [r.part for r in found if tuple(r) not in stored]
    if changed:
        trends = _with_part(three_point_trends(points.where(F.col("part").isin(changed))))
        # Small parts get one file each, large ones are split over tasks.
        trends.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(f"{path}/data-{version}")
    parts = [(*r, stored.get(tuple(r), f"data-{version}/part={r.part}")) for r in found]
    spark.createDataFrame(parts, PARTS_SCHEMA).coalesce(1).write.parquet(f"{path}/{version}")


def refresh_snapshots(spark: SparkSession, wh: Warehouse, root: str, audit_root: str | None = None) -> DataFrame:
    """Bring both snapshots up to date in new versions, then switch their pointers; never raises.

    Trends are computed again only for parts with changed series; the new version keeps the files of all others. A
    snapshot is written completely before its pointer moves, so readers see either the old or the new version, never a
    half-written one. The outcome is appended to the audit log as a 'materialized_view_refresh' event.
    """
    started = time.time()
    version = new_version()
    try:
        _write_trends(spark, wh, snapshot_path(root, TRENDS), version)
        dashboard_summary(wh).write.parquet(f"{snapshot_path(root, SUMMARY)}/{version}")
        for name in (TRENDS, SUMMARY):
            make_current(spark, snapshot_path(root, name), version)
        status = "completed"
        message = f"Materialized views refreshed successfully in {int(time.time() - started)} seconds"
    except Exception as exc:
        status, message = "failed", f"Materialized view refresh failed: {exc}"
    try:
        _log_refresh(spark, audit_root or root, status, message, int(time.time() - started))
    except Exception as exc:
        status, message = "failed", f"Refresh not logged: {exc}; {message}"
    return spark.createDataFrame([(status, message)], "status string, message string")


def _log_refresh(spark: SparkSession, audit_root: str, status: str, message: str, seconds: int) -> None:
    event = spark.createDataFrame(
        [(str(uuid.uuid4()), REFRESH_SOURCE, 0, status, message, seconds)],
        "load_id string, source_file string, records_processed bigint, load_status string, "
        "error_message string, load_duration_seconds int")
    event.select("load_id", F.localtimestamp().alias("load_timestamp"), "source_file", "records_processed",
                 F.lit(None).cast("bigint").alias("records_inserted"), F.lit(None).cast("bigint").alias("records_updated"),
                 F.lit(None).cast("bigint").alias("records_failed"), "load_status", "error_message",
                 "load_duration_seconds").write.mode("append").parquet(f"{audit_root}/{S.AUDIT}.parquet")
