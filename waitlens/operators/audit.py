"""State of loads from the append-only audit event log, and the fact rows readers may see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.sources.warehouse import broadcast_if_small, Warehouse

# Above this many loads the state table is joined with a shuffle instead of broadcast.
LOAD_STATE_BROADCAST_ROWS = 2_000_000

_STATE_FIELDS = ("load_status", "source_file", "records_processed", "records_inserted", "records_failed",
                 "error_message", "load_duration_seconds")


def load_audit_state(audit: DataFrame) -> DataFrame:
    """One row per load_id with its current event.

    The current event has the latest timestamp; on equal timestamps 'failed'
    beats 'completed', which beats any other status. Identical repeated events
    change nothing because the choice is a maximum over whole events.
    """
    rank = F.when(F.col("load_status") == "failed", 2).when(F.col("load_status") == "completed", 1).otherwise(0)
    event = F.struct(F.col("load_timestamp").alias("ts"), rank.alias("rank"),
                     *[F.col(c) for c in _STATE_FIELDS])
    agg = audit.groupBy("load_id").agg(F.max(event).alias("_e"), F.min("load_timestamp").alias("started_at"),
                                       F.max("load_timestamp").alias("last_event_at"))
    return agg.select("load_id", F.col("_e.source_file").alias("source_file"),
                      F.col("_e.load_status").alias("load_status"), "started_at", "last_event_at",
                      *[F.col(f"_e.{c}").alias(c) for c in ("records_processed", "records_inserted",
                                                            "records_failed", "error_message",
                                                            "load_duration_seconds")])


def visible_fact_rows(fact: DataFrame, audit: DataFrame) -> DataFrame:
    """Fact rows of completed loads and of loads made before auditing (NULL load_id)."""
    completed = load_audit_state(audit).filter(F.col("load_status") == "completed").select(
        F.col("load_id").alias("_done"))
    completed = broadcast_if_small(completed, LOAD_STATE_BROADCAST_ROWS)
    joined = fact.join(completed, fact["load_id"] == completed["_done"], "left")
    return joined.filter(F.col("load_id").isNull() | F.col("_done").isNotNull()).select(*fact.columns)


def stalled_loads(fact: DataFrame, audit: DataFrame) -> DataFrame:
    """Loads whose current state is 'in_progress', with the number of fact rows they wrote."""
    stalled = load_audit_state(audit).filter(F.col("load_status") == "in_progress").select(
        "load_id", "source_file", "started_at")
    written = (fact.filter(F.col("load_id").isNotNull()).groupBy("load_id")
               .agg(F.count(F.lit(1)).alias("orphan_rows")))
    return (stalled.join(written, "load_id", "left")
            .select("load_id", "source_file", "started_at",
                    F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows")))


def load_history_by_day(audit: DataFrame) -> DataFrame:
    """Loads started, completed and failed on each calendar day; a load ends on the day of its last event."""
    ended = lambda status: F.when(F.col("load_status") == status, 1).otherwise(0)
    day = lambda at, started, done, failed: F.struct(F.to_date(at).alias("load_day"), started.alias("s"), done.alias("c"), failed.alias("f"))
    days = F.array(day("started_at", F.lit(1), F.lit(0), F.lit(0)),
                   day("last_event_at", F.lit(0), ended("completed"), ended("failed")))
    return (load_audit_state(audit).select(F.inline(days)).where("s + c + f > 0").groupBy("load_day")
            .agg(F.sum("s").alias("loads_started"), F.sum("c").alias("loads_completed"), F.sum("f").alias("loads_failed")))


def load_reconciliation(fact: DataFrame, audit: DataFrame) -> DataFrame:
    """For every load the rows that its log entry promises, the rows that are stored, and the difference.

    Only a completed load may leave rows. Both sides are counted per load before they meet.
    """
    rank = F.when(F.col("load_status") == "failed", 2).when(F.col("load_status") == "completed", 1).otherwise(0)
    last = F.max(F.struct("load_timestamp", rank.alias("rank"), F.col("records_inserted").alias("rows")))["rows"]
    logged = load_audit_state(audit).select("load_id", "load_status").join(audit.groupBy("load_id").agg(last.alias("promised")), "load_id")
    logged = logged.withColumn("expected_rows", F.when(F.col("load_status") == "completed", F.col("promised")).otherwise(F.lit(0)))
    stored = fact.where("load_id is not null").groupBy("load_id").agg(F.count("*").alias("n"))
    both = logged.withColumn("known", F.lit(True)).join(stored, "load_id", "full")
    expected = F.when(F.col("known"), F.col("expected_rows")).otherwise(F.lit(0)).cast("bigint")
    rows = F.coalesce("n", F.lit(0)).cast("bigint")
    return both.select("load_id", "load_status", expected.alias("expected_rows"), rows.alias("stored_rows"),
                       (rows - expected).alias("difference"))


def warehouse_visible(wh: Warehouse) -> Warehouse:
    """The same warehouse with its fact table narrowed to the visible rows."""
    return wh.with_table("fact_wait_times", visible_fact_rows(wh.fact, wh.audit))


_STATE_CTE = """
ev AS (SELECT DISTINCT * FROM audit_data_loads),
st AS (
  SELECT load_id,
         arg_max_null(source_file, (load_timestamp, CASE load_status WHEN 'failed' THEN 2 WHEN 'completed' THEN 1 ELSE 0 END)) AS source_file,
         arg_max_null(load_status, (load_timestamp, CASE load_status WHEN 'failed' THEN 2 WHEN 'completed' THEN 1 ELSE 0 END)) AS load_status,
         min(load_timestamp) AS started_at, max(load_timestamp) AS last_event_at
  FROM ev GROUP BY load_id)
"""

# Checks in SQL (the per-event fields are checked through the status and file).
VISIBLE_FACT_ROWS_SQL = f"""
WITH {_STATE_CTE}
SELECT f.* FROM fact_wait_times f LEFT JOIN st ON f.load_id = st.load_id
WHERE f.load_id IS NULL OR st.load_status = 'completed'
"""

STALLED_LOAD_RECOVERY_SQL = f"""
WITH {_STATE_CTE}
SELECT st.load_id, st.source_file, st.started_at,
       (SELECT count(*) FROM fact_wait_times f WHERE f.load_id = st.load_id) AS orphan_rows
FROM st WHERE load_status = 'in_progress'
"""

LOAD_AUDIT_STATE_CHECK_SQL = f"""
WITH {_STATE_CTE}
SELECT load_id, source_file, load_status, started_at, last_event_at FROM st
"""

LOAD_HISTORY_BY_DAY_SQL = f"""
WITH {_STATE_CTE},
d AS (SELECT started_at::DATE AS load_day, 1 AS s, 0 AS c, 0 AS f FROM st
      UNION ALL SELECT last_event_at::DATE, 0, (load_status = 'completed')::INT, (load_status = 'failed')::INT FROM st)
SELECT load_day, sum(s), sum(c), sum(f) FROM d GROUP BY load_day HAVING sum(s) + sum(c) + sum(f) > 0
"""

LOAD_RECONCILIATION_SQL = f"""
WITH {_STATE_CTE},
p AS (SELECT ev.load_id, max(records_inserted) AS promised FROM ev JOIN st USING (load_id)
      WHERE ev.load_status = 'completed' AND load_timestamp = last_event_at GROUP BY ev.load_id),
e AS (SELECT st.load_id, load_status, CASE WHEN load_status = 'completed' THEN promised ELSE 0 END AS expected
      FROM st LEFT JOIN p ON st.load_id = p.load_id),
n AS (SELECT load_id, count(*) AS rows FROM fact_wait_times WHERE load_id IS NOT NULL GROUP BY load_id)
SELECT coalesce(e.load_id, n.load_id), load_status, CASE WHEN e.load_id IS NULL THEN 0 ELSE expected END, coalesce(rows, 0),
       coalesce(rows, 0) - CASE WHEN e.load_id IS NULL THEN 0 ELSE expected END
FROM e FULL JOIN n ON e.load_id = n.load_id
"""
