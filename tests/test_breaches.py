"""Streamed breach alerts: the same for any order, batch size and restart, and each raised once."""

from waitlens.streaming.breaches import ALERT, BREACH_ALERTS_SQL, RAISED, breach_alerts, start_breach_watch
from waitlens.sources.warehouse import Warehouse

from .conftest import data_dir
from .oracle import assert_same, duck


def test_alerts(spark, scratch_dir):
    for scale, order, steps, files in (("odd", "wait_time_id", 2, 1), ("sf0.001", "indicator_result", 1, 3), ("sf0.001", "created_at", 3, 2)):
        wh, root = Warehouse(spark, data_dir(scale)), f"{scratch_dir}/{scale}-{steps}"
        wh.fact.repartitionByRange(2 * steps, order).write.parquet(f"{root}/all")
        rows = spark.read.parquet(f"{root}/all").selectExpr("*", f"pmod(hash({order}), {steps}) as step")
        for step in range(steps):
            rows.where(f"step = {step}").drop("step").write.mode("append").parquet(f"{root}/landing")
            for query in start_breach_watch(wh, f"{root}/landing", root, files):
                query.awaitTermination()
        count = assert_same(breach_alerts(spark, root), duck(data_dir(scale)), BREACH_ALERTS_SQL)
        raised = spark.read.parquet(f"{root}/{RAISED}")
        assert count == raised.count() == raised.select(*ALERT).distinct().count() > 0
