"""Table schemas, seed members and domain constants of the wait-time warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Names of the stored tables.
FACT = "fact_wait_times"
PROVINCES = "dim_provinces"
PROCEDURES = "dim_procedures"
METRICS = "dim_metrics"
LEVELS = "dim_reporting_levels"
AUDIT = "audit_data_loads"
SHEET_ROWS = "wait_sheet_rows"
DIMENSIONS = (PROVINCES, PROCEDURES, METRICS, LEVELS)

# Metric names as stored in dim_metrics.metric_name.
P50 = "50th Percentile"
P90 = "90th Percentile"
VOL = "Volume"
BENCH = "% Meeting Benchmark"

# The national aggregate is stored as a province with this name.
CANADA = "Canada"

# Years a staged sheet row may carry, and years a stored fact row may carry.
FIRST_YEAR, LAST_YEAR = 2008, 2023
MIN_STORED_YEAR, MAX_STORED_YEAR = 2000, 2030

# Allowed data_quality_flag values of stored fact rows.
QUALITY_FLAGS = ("good", "fair", "poor", "n/a")

# Significance level of the hypothesis tests.
ALPHA = 0.05

# Clinical target waits in days per procedure name; procedures absent here
# have no target and are skipped by the computed compliance score.
TARGET_WAIT_DAYS = {
    "Cataract Surgery": 182,
    "Hip Replacement": 182,
    "Knee Replacement": 182,
    "MRI Scan": 90,
    "CT Scan": 30,
    "Breast Cancer Surgery": 28,
    "Colorectal Cancer Surgery": 28,
    "Lung Cancer Surgery": 28,
    "Prostate Cancer Surgery": 28,
    "Bladder Cancer Surgery": 28,
    "Radiation Therapy": 28,
    "CABG": 14,
    "Hip Fracture Repair": 2,
}

# The eight columns of a landed sheet, in sheet order, as they are named once
# landed, and the canonical staging names they take.
SHEET_COLUMNS = ("province_territory", "reporting_level", "region_name", "indicator",
                 "metric", "data_year", "unit_of_measurement", "indicator_result")
STAGED_NAMES = ("province_name", "reporting_level", "region_name", "procedure_name",
                "metric_name", "data_year", "unit_of_measurement", "indicator_result")
SHEET_KEY_COLUMNS = ("province_territory", "indicator", "metric", "data_year")
SOURCE_COLUMNS = ("source_file", "source_row", "file_modified_at")

TS = T.TimestampNTZType()

DIM_PROVINCES_SCHEMA = T.StructType([
    T.StructField("province_id", T.LongType()),
    T.StructField("province_code", T.StringType()),
    T.StructField("province_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("population_estimate", T.LongType()),
    T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
])
DIM_PROCEDURES_SCHEMA = T.StructType([
    T.StructField("procedure_id", T.LongType()),
    T.StructField("procedure_code", T.StringType()),
    T.StructField("procedure_name", T.StringType()),
    T.StructField("procedure_category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("is_surgery", T.BooleanType()),
    T.StructField("created_at", TS),
])
DIM_METRICS_SCHEMA = T.StructType([
    T.StructField("metric_id", T.LongType()),
    T.StructField("metric_code", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_type", T.StringType()),
    T.StructField("unit_of_measurement", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", TS),
])
DIM_LEVELS_SCHEMA = T.StructType([
    T.StructField("level_id", T.LongType()),
    T.StructField("level_code", T.StringType()),
    T.StructField("level_name", T.StringType()),
    T.StructField("description", T.StringType()),
])
FACT_SCHEMA = T.StructType([
    T.StructField("wait_time_id", T.StringType()),
    T.StructField("province_id", T.LongType()),
    T.StructField("procedure_id", T.LongType()),
    T.StructField("metric_id", T.LongType()),
    T.StructField("reporting_level_id", T.LongType()),
    T.StructField("data_year", T.IntegerType()),
    T.StructField("indicator_result", T.DecimalType(10, 2)),
    T.StructField("is_estimate", T.BooleanType()),
    T.StructField("data_quality_flag", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
    T.StructField("load_id", T.StringType()),
])
AUDIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("load_timestamp", TS),
    T.StructField("source_file", T.StringType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("records_inserted", T.LongType()),
    T.StructField("records_updated", T.LongType()),
    T.StructField("records_failed", T.LongType()),
    T.StructField("load_status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("load_duration_seconds", T.IntegerType()),
])
SHEET_ROWS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()),
     T.StructField("source_row", T.LongType()),
     T.StructField("file_modified_at", TS)]
    + [T.StructField(c, T.StringType()) for c in SHEET_COLUMNS])

SCHEMAS = {
    PROVINCES: DIM_PROVINCES_SCHEMA,
    PROCEDURES: DIM_PROCEDURES_SCHEMA,
    METRICS: DIM_METRICS_SCHEMA,
    LEVELS: DIM_LEVELS_SCHEMA,
    FACT: FACT_SCHEMA,
    AUDIT: AUDIT_SCHEMA,
    SHEET_ROWS: SHEET_ROWS_SCHEMA,
}

# Seed members of the four dimensions; ids count from 1 in this order.
SEED_LEVELS = [
    ("PROV", "Provincial", "One figure for a whole province"),
    ("REG", "Regional", "One figure for a health region inside a province"),
    ("NAT", "National", "One figure for the country"),
]
SEED_PROVINCES = [
    ("AB", "Alberta", "Western Canada", None),
    ("BC", "British Columbia", "Western Canada", None),
    ("MB", "Manitoba", "Central Canada", None),
    ("NB", "New Brunswick", "Atlantic Canada", None),
    ("NL", "Newfoundland and Labrador", "Atlantic Canada", None),
    ("NS", "Nova Scotia", "Atlantic Canada", None),
    ("ON", "Ontario", "Central Canada", None),
    ("PE", "Prince Edward Island", "Atlantic Canada", None),
    ("QC", "Quebec", "Central Canada", None),
    ("SK", "Saskatchewan", "Western Canada", None),
    ("CA", "Canada", "National", None),
]
SEED_PROCEDURES = [
    ("BLAD_SURG", "Bladder Cancer Surgery", "Cancer Surgery", "Removal of a bladder tumour", True),
    ("BRST_SURG", "Breast Cancer Surgery", "Cancer Surgery", "Removal of a breast tumour", True),
    ("CABG", "CABG", "Cardiac Surgery", "Bypass of narrowed heart arteries", True),
    ("CATA_SURG", "Cataract Surgery", "Ophthalmology", "Replacement of a clouded eye lens", True),
    ("COLR_SURG", "Colorectal Cancer Surgery", "Cancer Surgery", "Removal of a tumour of the colon or rectum", True),
    ("CT_SCAN", "CT Scan", "Diagnostic Imaging", "Cross-section X-ray scan", False),
    ("HIP_FRAC", "Hip Fracture Repair", "Orthopedic Surgery", "Fixing a broken hip", True),
    ("HIP_FRAC_EI", "Hip Fracture Repair/Emergency and Inpatient", "Orthopedic Surgery",
     "Fixing a broken hip, counted from arrival in emergency or on a ward", True),
    ("HIP_REPL", "Hip Replacement", "Orthopedic Surgery", "Artificial hip joint", True),
    ("KNEE_REPL", "Knee Replacement", "Orthopedic Surgery", "Artificial knee joint", True),
    ("LUNG_SURG", "Lung Cancer Surgery", "Cancer Surgery", "Removal of a lung tumour", True),
    ("MRI_SCAN", "MRI Scan", "Diagnostic Imaging", "Scan by magnetic fields", False),
    ("PROST_SURG", "Prostate Cancer Surgery", "Cancer Surgery", "Removal of a prostate tumour", True),
    ("RAD_THER", "Radiation Therapy", "Cancer Treatment", "Tumour treatment by radiation", False),
]
SEED_METRICS = [
    ("P50", "50th Percentile", "percentile", "Days", "Days within which half of the patients were treated"),
    ("P90", "90th Percentile", "percentile", "Days", "Days within which nine in ten patients were treated"),
    ("VOL", "Volume", "volume", "Number of cases", "Cases treated in the year"),
    ("BENCH", "% Meeting Benchmark", "benchmark", "Proportion",
     "Share of cases treated within the target wait"),
]
