"""Name-to-id mapping of staged rows against the dimensions: exact, case-insensitive and loose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.sources.warehouse import Warehouse

# (staged column, dimension, dimension id column, dimension name column, output id column)
KEYS = (("province_name", S.PROVINCES, "province_id", "province_name", "province_id"),
        ("procedure_name", S.PROCEDURES, "procedure_id", "procedure_name", "procedure_id"),
        ("metric_name", S.METRICS, "metric_id", "metric_name", "metric_id"),
        ("reporting_level", S.LEVELS, "level_id", "level_name", "reporting_level_id"))


def _name_ids(wh: Warehouse, table: str, id_col: str, name_col: str, lower: bool = False) -> DataFrame:
    """One id per (optionally lower-cased) dimension name: the lowest, should names repeat."""
    name = F.lower(F.col(name_col)) if lower else F.col(name_col)
    ids = wh.dimension(table).groupBy(name.alias("_name")).agg(F.min(id_col).alias("_id"))
    return F.broadcast(ids)


def map_dimension_keys(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """Staged rows with the four dimension ids matched exactly (case, accents and spaces matter)."""
    out = staged
    for col, table, id_col, name_col, out_col in KEYS:
        ids = _name_ids(wh, table, id_col, name_col).withColumnRenamed("_id", out_col)
        out = out.join(ids, out[col] == ids["_name"], "left").drop("_name")
    ok = F.lit(True)
    for *_, out_col in KEYS:
        ok = ok & F.col(out_col).isNotNull()
    status = F.when(ok, F.lit("accepted")).otherwise(
        F.format_string("Row %d: Missing dimension mapping", F.col("source_row")))
    return out.withColumn("is_estimate", F.lit(False)).withColumn("status", status)


def dimension_key_mapping(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """Ids and accept/reject status of every staged row."""
    return map_dimension_keys(staged, wh).select(
        "source_file", "file_modified_at", "source_row", "province_id", "procedure_id", "metric_id",
        "reporting_level_id", "is_estimate", "status")


def dimension_mapping_report(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """How many distinct staged province and procedure names map exactly, and the names that do not."""
    parts = []
    for label, col, table, name_col in (("provinces", "province_name", S.PROVINCES, "province_name"),
                                        ("procedures", "procedure_name", S.PROCEDURES, "procedure_name")):
        names = staged.filter(F.col(col).isNotNull()).select(F.col(col).alias("name")).distinct()
        dim = F.broadcast(wh.table(table).select(F.col(name_col).alias("name")).distinct()
                          .withColumn("_known", F.lit(True)))
        m = names.join(dim, "name", "left")
        parts.append(m.agg(
            F.count(F.lit(1)).alias("total_unique"), F.count("_known").alias("mapped"),
            F.array_sort(F.collect_list(F.when(F.col("_known").isNull(), F.col("name")))).alias("unmapped_names"))
            .select(F.lit(label).alias("dimension"), "total_unique", "mapped",
                    (F.col("total_unique") - F.col("mapped")).alias("unmapped"), "unmapped_names"))
    return parts[0].unionByName(parts[1])


def loose_province_match(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """Province id per distinct staged name: case-insensitive equality, else the lowest id containing it.

    In the containment test '%' and '_' of the name act as wildcards. The
    distinct names meet the small province dimension in one broadcast join.
    """
    names = staged.filter(F.col("province_name").isNotNull()).select("province_name").distinct()
    prov = F.broadcast(wh.table(S.PROVINCES).select(F.col("province_id").alias("_id"),
                                                    F.lower("province_name").alias("_lname")))
    text = F.lower(F.col("province_name"))
    pattern = F.concat(F.lit("%"), F.regexp_replace(text, r"\\", r"\\\\"), F.lit("%"))
    cand = names.withColumn("_pattern", pattern).join(
        prov, F.expr("_lname = lower(province_name) OR _lname LIKE _pattern"), "left")
    best = cand.groupBy("province_name").agg(
        F.min(F.when(F.col("_lname") == F.lower(F.col("province_name")), F.col("_id"))).alias("_exact"),
        F.min("_id").alias("_any"))
    return best.select("province_name", F.coalesce("_exact", "_any").cast("bigint").alias("province_id"))


def procedure_metric_lookup(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """Procedure and metric ids of distinct staged names by case-insensitive equality, else NULL."""
    parts = []
    for kind, col, table, id_col, name_col in (("procedure", "procedure_name", S.PROCEDURES, "procedure_id",
                                                "procedure_name"),
                                               ("metric", "metric_name", S.METRICS, "metric_id", "metric_name")):
        names = staged.filter(F.col(col).isNotNull()).select(F.col(col).alias("name")).distinct()
        ids = _name_ids(wh, table, id_col, name_col, lower=True)
        parts.append(names.join(ids, F.lower(F.col("name")) == ids["_name"], "left")
                     .select(F.lit(kind).alias("kind"), "name", F.col("_id").cast("bigint").alias("id")))
    return parts[0].unionByName(parts[1])
