"""waitlens: wait-time indicator analytics on Spark.

Loads landed spreadsheet rows into an audited star schema on Parquet and
computes data-quality reports, regional comparisons and rankings, trends,
hypothesis tests, benchmark compliance, insights and CSV exports as
DataFrame operators, each over all series at once.
"""

__version__ = "0.1.0"
