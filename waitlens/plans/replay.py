"""Replay the rows that loading rejected: resolve their names loosely, load what can be saved and keep the rest with its reason.

Recovered rows enter the fact table as one audited load. A list of replayed rows, written before the load completes, names
that load; only rows of completed loads count as replayed, so a stopped replay is redone and a finished one adds nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.operators.audit import load_audit_state
from waitlens.operators.mapping import loose_province_match, map_dimension_keys, procedure_metric_lookup
from waitlens.operators.staging import load_id_of
from waitlens.plans.etl import MAX_REGION_LENGTH, load_events, read_or_empty
from waitlens.plans.versions import replace_table
from waitlens.session import stored
from waitlens.sources.warehouse import Warehouse

REPLAYED, QUARANTINE, SOURCE = "replayed_rows", "quarantined_rows", "quarantine_replay"
ROW = ("source_file", "file_modified_at", "source_row")
IDS = {"province": "province_id", "procedure": "procedure_id", "metric": "metric_id", "reporting_level": "reporting_level_id"}
REPLAY_COLUMNS = (*ROW, *IDS.values(), "unresolved", "status")
REPLAYED_SCHEMA = "source_file string, file_modified_at timestamp_ntz, source_row bigint, load_id string"


def replayed_rows(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """The ``staged`` rows without an exact match, with loosely resolved ids, the names left ``unresolved`` and a status."""
    rejected = stored(map_dimension_keys(staged, wh).where("status <> 'accepted'").drop(*IDS.values(), "status"), "rejected-rows")
    lookup = procedure_metric_lookup(rejected, wh)
    levels = wh.dimension(S.LEVELS).groupBy(F.lower("level_name").alias("level")).agg(F.min("level_id").alias("id"))
    found = {"province": loose_province_match(rejected, wh).select(F.col("province_name").alias("name"), F.col("province_id").alias("id")),
             "procedure": lookup.where("kind = 'procedure'").select("name", "id"),
             "metric": lookup.where("kind = 'metric'").select("name", "id"), "reporting_level": levels.select(F.col("level").alias("name"), "id")}
    rows = rejected
    for kind, ids in found.items():
        name = F.lower("reporting_level") if kind == "reporting_level" else F.col(f"{kind}_name")
        known = ids.where("name <> ''").select(F.col("name").alias("_name"), F.col("id").cast("bigint").alias(IDS[kind]))
        rows = rows.join(known, name == F.col("_name"), "left").drop("_name")
    unresolved = F.array_compact(F.array(*[F.when(F.col(c).isNull(), kind) for kind, c in IDS.items()]))
    invalid = F.coalesce(F.col("indicator_result") < 0, F.lit(False)) | F.coalesce(
        F.char_length("region_name") > MAX_REGION_LENGTH, F.lit(False))
    return rows.withColumn("unresolved", unresolved).withColumn(
        "status", F.when(F.size("unresolved") > 0, "unresolved").when(invalid, "invalid").otherwise("recovered"))


def replay_quarantine(staged: DataFrame, wh: Warehouse, target_root: str) -> DataFrame:
    """Append the recovered rows that no earlier replay added, keep the others in quarantine, and report all of them."""
    spark, started, now = staged.sparkSession, time.time(), F.localtimestamp()
    rows = stored(replayed_rows(staged, wh), "replayed-rows")
    audit_path, done_path = f"{target_root}/{S.AUDIT}.parquet", f"{target_root}/{REPLAYED}.parquet"
    completed = load_audit_state(read_or_empty(spark, audit_path, S.AUDIT_SCHEMA)).where("load_status = 'completed'").select("load_id")
    done = read_or_empty(spark, done_path, REPLAYED_SCHEMA).join(completed, "load_id").select(*ROW)
    # Stored, as the tables that it reads get new rows below.
    new = stored(rows.where("status = 'recovered'").join(done, list(ROW), "left_anti"), "recovered-rows")
    left = rows.where("status <> 'recovered'")
    replace_table(left, f"{target_root}/{QUARANTINE}")
    if count := new.count():
        load_id = str(uuid.uuid4())
        load = spark.createDataFrame([(load_id, SOURCE, count, count, 0, "completed")],
                                     "load_id string, source_file string, records_processed bigint, records_inserted bigint, "
                                     "records_failed bigint, load_status string")
        load_events(load, "in_progress", now).write.mode("append").parquet(audit_path)
        new.select(load_id_of(*map(F.col, ROW)).alias("wait_time_id"), *IDS.values(), "data_year",
                   F.col("indicator_result").try_cast("decimal(10,2)").alias("indicator_result"), F.lit(False).alias("is_estimate"),
                   "data_quality_flag", "region_name", now.alias("created_at"), now.alias("updated_at"), F.lit(load_id).alias("load_id")
                   ).write.mode("append").partitionBy("data_year").parquet(f"{target_root}/{S.FACT}.parquet")
        new.select(*ROW, F.lit(load_id).alias("load_id")).write.mode("append").parquet(done_path)
        load_events(load, "completed", now, int(time.time() - started)).write.mode("append").parquet(audit_path)
    return rows.select(*REPLAY_COLUMNS)
