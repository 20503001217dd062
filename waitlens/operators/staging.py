"""Landed sheet rows to typed staging rows, and the structure and validation reports of each file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.functions.text import one_decimal_text, parse_number, ustrip, whole_year

FILE_KEYS = ("source_file", "file_modified_at")
REQUIRED_STAGED = ("province_name", "procedure_name", "metric_name", "data_year")


def load_id_of(source_file: Column, modified_at: Column, salt: Column | None = None) -> Column:
    """A UUID-shaped id derived from a file's name and modification time (and an optional attempt salt)."""
    parts = [source_file, modified_at.cast("string")] + ([salt] if salt is not None else [])
    h = F.sha2(F.concat_ws("|", *parts), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def distinct_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Drop repeated copies of landed rows: rows agreeing on file, modification time and row are copies.

    Rows are dealt out first, so they are sorted once and in small parts, however many a file's row group holds. The numbers
    come first in the order, as the names begin alike and take longest to compare.
    """
    keys = ["file_modified_at", "source_row", "source_file"]
    return sheet.repartition(*keys).dropDuplicates(keys)


def _all_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def is_blank(prefix: str = "") -> Column:
    """True for rows that blank-row filtering drops: every sheet cell NULL, or every key cell NULL."""
    return _all_null(S.SHEET_COLUMNS) | _all_null(S.SHEET_KEY_COLUMNS)


def blank_row_filter(sheet: DataFrame) -> DataFrame:
    """Drop rows whose eight sheet cells are all NULL and rows whose key cells are all NULL; repeats stay."""
    return sheet.filter(~is_blank())


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename columns: stripped, lower case, each space an underscore; values untouched."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def _renamed(sheet: DataFrame) -> DataFrame:
    return sheet.withColumnsRenamed(dict(zip(S.SHEET_COLUMNS, S.STAGED_NAMES)))


def clean_data_types(sheet: DataFrame) -> DataFrame:
    """Rename to staging names, coerce year and result to doubles and strip the name columns; no filtering."""
    df = _renamed(sheet)
    return df.select(
        "source_file", "source_row", "file_modified_at",
        ustrip("province_name").alias("province_name"), "reporting_level", "region_name",
        ustrip("procedure_name").alias("procedure_name"), ustrip("metric_name").alias("metric_name"),
        parse_number("data_year").alias("data_year"), "unit_of_measurement",
        parse_number("indicator_result").alias("indicator_result"))


def staged_with_flags(sheet: DataFrame, first_year: int = S.FIRST_YEAR, last_year: int = S.LAST_YEAR) -> DataFrame:
    """Every non-blank distinct sheet row, typed and trimmed, with ``year_ok`` marking rows staging keeps."""
    rows = blank_row_filter(distinct_sheet_rows(sheet))
    df = _renamed(rows)
    year = whole_year("data_year")
    result = parse_number("indicator_result")
    return df.select(
        "source_file", "file_modified_at", "source_row",
        ustrip("province_name").alias("province_name"), ustrip("reporting_level").alias("reporting_level"),
        "region_name", ustrip("procedure_name").alias("procedure_name"),
        ustrip("metric_name").alias("metric_name"), year.alias("data_year"), "unit_of_measurement",
        result.alias("indicator_result"),
        F.when(result.isNull(), "n/a").otherwise("good").alias("data_quality_flag"),
        F.coalesce(year.between(first_year, last_year), F.lit(False)).alias("year_ok"))


STAGED_COLUMNS = ("source_file", "file_modified_at", "source_row", "province_name", "reporting_level",
                  "region_name", "procedure_name", "metric_name", "data_year", "unit_of_measurement",
                  "indicator_result", "data_quality_flag")


def staged_sheet_rows(sheet: DataFrame, tag: bool = True) -> DataFrame:
    """Typed, trimmed and flagged staging rows of years 2008-2023, tagged with load_id and processed_at."""
    df = staged_with_flags(sheet).filter(F.col("year_ok")).select(*STAGED_COLUMNS)
    if tag:
        df = df.withColumn("load_id", load_id_of(F.col("source_file"), F.col("file_modified_at"))) \
               .withColumn("processed_at", F.localtimestamp())
    return df


def with_sheet_columns(sheet: DataFrame) -> DataFrame:
    """``sheet`` with every expected column; absent ones are NULL."""
    return sheet.withColumns({c: F.lit(None).cast("string") for c in S.SHEET_COLUMNS if c not in sheet.columns})


def load_gates(sheet: DataFrame) -> DataFrame:
    """Per landed file: rows left after blank filtering and after staging, and whether each step passed."""
    present = set(sheet.columns)
    extract_cols = all(c in present for c in S.SHEET_COLUMNS)
    transform_cols = all(c in present for c in ("province_territory", "indicator", "metric", "data_year"))
    rows = distinct_sheet_rows(with_sheet_columns(sheet))
    year = whole_year("data_year")
    kept = ~is_blank()
    staged = kept & F.coalesce(year.between(S.FIRST_YEAR, S.LAST_YEAR), F.lit(False))
    agg = rows.groupBy(*FILE_KEYS).agg(F.count(F.when(kept, 1)).alias("extracted_rows"),
                                       F.count(F.when(staged, 1)).alias("staged_rows"))
    return agg.select(*FILE_KEYS, "extracted_rows",
                      (F.lit(extract_cols) & (F.col("extracted_rows") >= 1)).alias("extract_ok"),
                      "staged_rows", (F.lit(transform_cols) & (F.col("staged_rows") >= 1)).alias("transform_ok"))


def sheet_structure_report(sheet: DataFrame) -> DataFrame:
    """Per landed file: rows, columns, missing columns, empty rows, out-of-range years and cell completeness."""
    missing = [c for c in S.SHEET_COLUMNS if c not in sheet.columns]
    rows = distinct_sheet_rows(with_sheet_columns(sheet))
    year = parse_number("data_year")
    cells = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in S.SHEET_COLUMNS), F.lit(0))
    agg = rows.groupBy(*FILE_KEYS).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(_all_null(S.SHEET_COLUMNS), 1)).alias("empty_rows"),
        F.count(F.when(year.isNotNull() & ~year.between(S.FIRST_YEAR, S.LAST_YEAR), 1)).alias("years_out_of_range"),
        F.sum(cells).alias("_cells"))
    return agg.select(*FILE_KEYS, "total_rows", F.lit(len(S.SHEET_COLUMNS)).alias("total_columns"),
                      F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
                      "empty_rows", "years_out_of_range",
                      (F.col("_cells") * F.lit(100.0) / (F.col("total_rows") * len(S.SHEET_COLUMNS)))
                      .alias("data_completeness"))


def staged_validation_report(sheet: DataFrame) -> DataFrame:
    """Per file with staged rows: counts of records, valid keys, NULL years, negative results; years; names."""
    st = staged_sheet_rows(sheet, tag=False)
    valid = F.lit(True)
    for c in REQUIRED_STAGED:
        valid = valid & F.col(c).isNotNull()
    return st.groupBy(*FILE_KEYS).agg(
        F.count(F.lit(1)).alias("total_records"), F.count(F.when(valid, 1)).alias("valid_records"),
        F.count(F.when(F.col("data_year").isNull(), 1)).alias("null_years"),
        F.count(F.when(F.col("indicator_result") < 0, 1)).alias("negative_results"),
        F.min("data_year").alias("min_year"), F.max("data_year").alias("max_year"),
        F.countDistinct("province_name").alias("unique_provinces"),
        F.countDistinct("procedure_name").alias("unique_procedures"))


def column_completeness(sheet: DataFrame) -> DataFrame:
    """Percent of non-NULL values per column of the landed rows, and whether required columns pass."""
    cols = sheet.columns
    agg = sheet.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(f"_n{i}")
                                                           for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("non_null"),
                                 F.lit(c in S.SHEET_COLUMNS).alias("required")) for i, c in enumerate(cols)])
    out = agg.select("_total", F.inline(entries))
    return out.select("column_name", "non_null", F.col("_total").alias("total"),
                      F.try_divide(F.col("non_null") * F.lit(100.0), F.col("_total")).alias("completeness_pct"),
                      "required", (~(F.col("required") & (F.col("non_null") == 0))).alias("is_valid"))


def safe_numeric_parse(sheet: DataFrame, default: float | None = None) -> DataFrame:
    """Each distinct result text with its parsed number, or ``default`` when it is not a plain number."""
    texts = sheet.filter(F.col("indicator_result").isNotNull()).select(
        F.col("indicator_result").alias("raw_text")).distinct()
    fallback = None if default is None else F.lit(float(default))
    return texts.select("raw_text", parse_number("raw_text", fallback).alias("value"))


def number_text(fact: DataFrame) -> DataFrame:
    """Every stored result as fixed one-decimal text, 'N/A' when missing."""
    return fact.select("wait_time_id", one_decimal_text("indicator_result").alias("text"))


_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_STRIP = r"regexp_replace({c}, '^[\s\x{{0b}}\x{{85}}\pZ]+|[\s\x{{0b}}\x{{85}}\pZ]+$', '', 'g')"


def _strip_sql(c: str) -> str:
    return _STRIP.format(c=c)


def _num_sql(c: str) -> str:
    s = _strip_sql(c)
    return f"(CASE WHEN regexp_full_match({s}, {_NUM}) THEN CAST({s} AS DOUBLE) END)"


BLANK_ROW_FILTER_SQL = """
SELECT * FROM wait_sheet_rows
WHERE NOT (province_territory IS NULL AND reporting_level IS NULL AND region_name IS NULL AND indicator IS NULL
           AND metric IS NULL AND data_year IS NULL AND unit_of_measurement IS NULL AND indicator_result IS NULL)
  AND NOT (province_territory IS NULL AND indicator IS NULL AND metric IS NULL AND data_year IS NULL)
"""

CLEAN_COLUMN_NAMES_SQL = "SELECT * FROM wait_sheet_rows"

SAFE_NUMERIC_PARSE_SQL = f"""
SELECT DISTINCT indicator_result AS raw_text, {_num_sql("indicator_result")} AS value
FROM wait_sheet_rows WHERE indicator_result IS NOT NULL
"""

NUMBER_TEXT_SQL = """
SELECT wait_time_id, CASE WHEN indicator_result IS NULL THEN 'N/A'
       ELSE CAST(CAST(round_even(indicator_result, 1) AS DECIMAL(38,1)) AS VARCHAR) END FROM fact_wait_times
"""

COLUMN_COMPLETENESS_CHECK_SQL = """
SELECT count(*), count(province_territory), count(indicator_result), count(data_year) FROM wait_sheet_rows
"""
