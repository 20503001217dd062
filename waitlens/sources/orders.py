"""Stand-in wait-time indicators derived from order tables (line items as cases).

Each line item is one case: its wait is the days between order and shipment,
scaled per procedure; provinces are the customers' nations. Per province,
procedure and year this yields the four indicators of the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.sources.warehouse import broadcast_if_small

# First word of the part type -> (procedure, wait divisor, target wait in days).
PART_TYPE_PROCEDURES = {
    "ECONOMY": ("Hip Replacement", 4, 182),
    "LARGE": ("MRI Scan", 6, 90),
    "MEDIUM": ("CT Scan", 12, 30),
    "PROMO": ("Breast Cancer Surgery", 24, 28),
    "SMALL": ("Lung Cancer Surgery", 48, 28),
    "STANDARD": ("Radiation Therapy", 64, 28),
}
YEAR_SHIFT = 22
SMALL_TABLE_ROWS = 10_000


def wait_facts_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per (province, procedure, year): median and 90th-percentile wait, volume and share within target."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}.parquet")

    mapping = spark.createDataFrame([(k, p, d, t) for k, (p, d, t) in PART_TYPE_PROCEDURES.items()],
                                    "type_word string, procedure_name string, divisor int, target int")
    nation = broadcast_if_small(read("nation").select("n_nationkey", "n_name", "n_regionkey"), SMALL_TABLE_ROWS)
    region = broadcast_if_small(read("region").select("r_regionkey", "r_name"), SMALL_TABLE_ROWS)
    part = read("part").select("p_partkey", F.split("p_type", " ")[0].alias("type_word")).join(
        F.broadcast(mapping), "type_word")
    cases = (read("lineitem").select("l_orderkey", "l_partkey", "l_shipdate")
             .join(read("orders").select("o_orderkey", "o_custkey", "o_orderdate"),
                   F.col("l_orderkey") == F.col("o_orderkey"))
             .join(read("customer").select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
             .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
             .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
             .join(part, F.col("l_partkey") == F.col("p_partkey"))
             .filter(F.col("o_orderdate").isNotNull() & F.col("l_shipdate").isNotNull()))
    days = F.abs(F.datediff(F.to_date("l_shipdate"), F.to_date("o_orderdate")))
    cases = cases.select((F.col("n_nationkey") + 1).cast("bigint").alias("province_id"),
                         F.col("n_name").alias("province_name"), F.col("r_name").alias("region"),
                         "procedure_name", (F.year(F.to_date("o_orderdate")) + YEAR_SHIFT).cast("int").alias("data_year"),
                         (days / F.col("divisor")).cast("int").alias("wait"), "target")
    keys = ["province_id", "province_name", "region", "procedure_name", "data_year"]
    agg = cases.groupBy(*keys).agg(
        F.percentile("wait", F.lit(0.5)).alias("p50"), F.percentile("wait", F.lit(0.9)).alias("p90"),
        F.count(F.lit(1)).alias("vol"),
        (F.count(F.when(F.col("wait") <= F.col("target"), 1)) * F.lit(100.0) / F.count(F.lit(1))).alias("bench"))

    def as_dec(c):
        return F.round(c.cast("decimal(38,10)"), 2).cast("decimal(10,2)")

    metrics = F.array(
        F.struct(F.lit(S.P50).alias("metric_name"), as_dec(F.col("p50")).alias("indicator_result")),
        F.struct(F.lit(S.P90).alias("metric_name"), as_dec(F.col("p90")).alias("indicator_result")),
        F.struct(F.lit(S.VOL).alias("metric_name"), as_dec(F.col("vol")).alias("indicator_result")),
        F.struct(F.lit(S.BENCH).alias("metric_name"), as_dec(F.col("bench")).alias("indicator_result")))
    return agg.select("province_id", "province_name", "region", "procedure_name", F.inline(metrics),
                      "data_year").select("province_id", "province_name", "region", "procedure_name",
                                          "metric_name", "data_year", "indicator_result")


_CASES = " UNION ALL ".join(f"SELECT '{k}' AS w, '{p}' AS procedure_name, {d} AS divisor, {t} AS target"
                            for k, (p, d, t) in PART_TYPE_PROCEDURES.items())

WAIT_FACTS_FROM_ORDERS_SQL = f"""
WITH m AS ({_CASES}),
c AS (
  SELECT n.n_nationkey + 1 AS province_id, n.n_name AS province_name, r.r_name AS region, m.procedure_name,
         year(CAST(o.o_orderdate AS DATE)) + 22 AS data_year,
         abs(date_diff('day', CAST(o.o_orderdate AS DATE), CAST(l.l_shipdate AS DATE))) // m.divisor AS wait,
         m.target
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer cu ON o.o_custkey = cu.c_custkey
  JOIN nation n ON cu.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
  JOIN part p ON l.l_partkey = p.p_partkey JOIN m ON split_part(p.p_type, ' ', 1) = m.w
  WHERE o.o_orderdate IS NOT NULL AND l.l_shipdate IS NOT NULL),
g AS (
  SELECT province_id, province_name, region, procedure_name, data_year,
         quantile_cont(wait, 0.5) AS p50, quantile_cont(wait, 0.9) AS p90, count(*) AS vol,
         100.0 * count(*) FILTER (WHERE wait <= target) / count(*) AS bench
  FROM c GROUP BY ALL)
SELECT province_id, province_name, region, procedure_name, '50th Percentile', data_year, CAST(round(p50::DECIMAL(38,10), 2) AS DECIMAL(10,2)) FROM g
UNION ALL SELECT province_id, province_name, region, procedure_name, '90th Percentile', data_year, CAST(round(p90::DECIMAL(38,10), 2) AS DECIMAL(10,2)) FROM g
UNION ALL SELECT province_id, province_name, region, procedure_name, 'Volume', data_year, CAST(vol AS DECIMAL(10,2)) FROM g
UNION ALL SELECT province_id, province_name, region, procedure_name, '% Meeting Benchmark', data_year, CAST(round(bench::DECIMAL(38,10), 2) AS DECIMAL(10,2)) FROM g
"""
