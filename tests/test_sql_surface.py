"""SQL table and lookup functions against the DataFrame reports that they expose."""

import pytest

from waitlens.operators import  mapping, staging
from waitlens.plans import sql_surface
from waitlens.sources.warehouse import Warehouse

from .conftest import data_dir

PROCEDURE = "Hip Replacement"


def test_lookups_and_parameters(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    staged = staging.staged_sheet_rows(wh.sheet_rows, tag=False)
    got = {(r.kind, r.name): r.id for r in sql_surface.sql_lookup_functions(spark, wh, staged).collect()}
    want = {("province", r.province_name): r.province_id for r in mapping.loose_province_match(staged, wh).collect()}
    want |= {(r.kind, r.name): r.id for r in mapping.procedure_metric_lookup(staged, wh).collect()}
    assert got == want
    rows = sql_surface.adhoc_sql(spark, wh, "SELECT province_id FROM dim_provinces WHERE province_name = :name", {"name": "Ontario"})
    assert [tuple(r) for r in rows.collect()] == [(7,)]
