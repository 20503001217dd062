"""Small warehouses built inside tests from seeded dimensions and hand-written fact rows."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from waitlens import schema as S
from waitlens.plans.seed import seed_dimensions
from waitlens.sources.warehouse import Warehouse

PROVINCE_ID = {name: i for i, (_, name, _, _) in enumerate(S.SEED_PROVINCES, start=1)}
PROCEDURE_ID = {name: i for i, (_, name, _, _, _) in enumerate(S.SEED_PROCEDURES, start=1)}
METRIC_ID = {name: i for i, (_, name, _, _, _) in enumerate(S.SEED_METRICS, start=1)}
LEVEL_ID = {name: i for i, (_, name, _) in enumerate(S.SEED_LEVELS, start=1)}
T0 = dt.datetime(2024, 2, 1)


def fact_row(province, procedure, metric, year, value, level="Provincial", region="N/A", flag=None, load_id=None):
    value = None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))
    return (str(uuid.uuid4()), PROVINCE_ID[province], PROCEDURE_ID[procedure], METRIC_ID[metric], LEVEL_ID[level],
            year, value, False, flag or ("n/a" if value is None else "good"), region, T0, T0, load_id)


def small_warehouse(spark, rows, audit_rows=()):
    frames = seed_dimensions(spark)
    frames[S.FACT] = spark.createDataFrame(list(rows), S.FACT_SCHEMA)
    frames[S.AUDIT] = spark.createDataFrame(list(audit_rows), S.AUDIT_SCHEMA)
    return Warehouse(spark, None, frames)


def series(province, procedure, values, start=2019, metric=S.P50):
    return [fact_row(province, procedure, metric, start + i, v) for i, v in enumerate(values)]
