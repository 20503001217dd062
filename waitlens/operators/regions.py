"""Waits of health regions, adjusted for the procedures and years that each region reports.

Regions that report mostly slow procedures would look slow in a plain average. So each logarithm of a wait is taken as a region's
effect plus the effect of its cell, a procedure in one year, and both are fitted by least squares over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.operators.indicators import REGIONAL, clean_region
from waitlens.operators.selection import multi_metric_pivot
from waitlens.session import stored
from waitlens.sources.warehouse import Warehouse

REGION, CELL = ("province_name", "region_name"), ("procedure_name", "data_year")
REGIONS_AT_ONCE = 1_000
RIGHT_SIDE = -1  # column number of the equations' right side


def _equations(regions: Iterator[pd.DataFrame], cells: int) -> Iterator[pd.DataFrame]:
    """One task's share of the equations for the cells' effects, once each region's effect is put as its mean error."""
    total = np.zeros((cells, cells + 1))
    for batch in regions:
        for start in range(0, len(batch), REGIONS_AT_ONCE):
            part = batch.iloc[start:start + REGIONS_AT_ONCE]
            row, cell = np.repeat(np.arange(len(part)), part["cells"].str.len()), np.concatenate(part["cells"].to_list())
            n, logs = np.zeros((2, len(part), cells))
            n[row, cell], logs[row, cell] = np.concatenate(part["counts"].to_list()), np.concatenate(part["logs"].to_list())
            share = n / n.sum(axis=1, keepdims=True)
            total[:, :-1] += np.diag(n.sum(axis=0)) - share.T @ n
            total[:, -1] += logs.sum(axis=0) - share.T @ logs.sum(axis=1)
    i, j = np.nonzero(total)
    yield pd.DataFrame({"i": i, "j": np.where(j == cells, RIGHT_SIDE, j), "value": total[i, j]})


def linked_cells(table: np.ndarray) -> np.ndarray:
    """The smallest number of the cells that each cell is linked with, itself included. A link is an entry off the diagonal."""
    found = np.full(len(table), -1)
    for first in range(len(table)):
        waiting = [first] if found[first] < 0 else []
        while waiting:
            cell = waiting.pop()
            if found[cell] < 0:
                found[cell] = first
                waiting.extend(np.flatnonzero((table[cell] != 0) & (found < 0)))
    return found


def cell_effects(table: np.ndarray, right: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Solve the equations within each set of linked cells; the first cell of a set has effect 0."""
    effects = np.zeros(len(table))
    for first in np.unique(linked):
        rest = np.flatnonzero(linked == first)[1:]
        effects[rest] = np.linalg.solve(table[np.ix_(rest, rest)], right[rest])
    return effects


def adjusted_region_waits(wh: Warehouse) -> DataFrame:
    """Each region's typical wait as a ratio to the regions it can be compared with.

    Regions can be compared if they share a cell, also through other regions; ``linked_regions`` counts them, and their effects
    average 0. A region without others has ratio 1. Only the equations between cells reach the driver. Their number is bounded
    by procedures times years, however many regions and rows there are. Rows without a region name or a positive median wait
    take no part; without any rows the result is empty.
    """
    rows = multi_metric_pivot(wh).where((F.col("reporting_level") == REGIONAL) & (F.col("p50_days") > 0)).withColumn(
        "region_name", clean_region("region_name")).where("region_name is not null")
    sums = stored(rows.groupBy(*REGION, *CELL).agg(
        F.count("*").alias("n"), F.sum(F.ln(F.col("p50_days").cast("double"))).alias("logs")), "region-cells")
    cells = [tuple(r) for r in sums.select(*CELL).distinct().orderBy(*CELL).collect()]
    numbers = wh.spark.createDataFrame([(*c, i) for i, c in enumerate(cells)], "procedure_name string, data_year int, cell int")
    entries = F.collect_list(F.struct("cell", "n", "logs"))
    regions = sums.join(numbers, list(CELL)).groupBy(*REGION).agg(entries.alias("e")).select(
        F.col("e.cell").alias("cells"), F.col("e.n").alias("counts"), F.col("e.logs").alias("logs"))
    found = (regions.mapInPandas(lambda batches: _equations(batches, len(cells)), "i int, j int, value double")
             .groupBy("i", "j").agg(F.sum("value").alias("value")).collect())
    table = np.zeros((len(cells), len(cells) + 1))
    for r in found:
        table[r.i, r.j] = r.value
    linked = linked_cells(table[:, :-1])
    effects = cell_effects(table[:, :-1], table[:, -1], linked)
    solved = wh.spark.createDataFrame([(*c, int(s), float(e)) for c, s, e in zip(cells, linked, effects)],
                                      "procedure_name string, data_year int, linked int, cell_effect double")
    fitted = stored(sums.join(solved, list(CELL)).groupBy(*REGION).agg(
        F.sum("n").alias("observations"), F.min("linked").alias("linked"),
        (F.sum(F.col("logs") - F.col("n") * F.col("cell_effect")) / F.sum("n")).alias("effect")), "region-effects")
    typical = fitted.groupBy("linked").agg(F.count("*").alias("linked_regions"), F.avg("effect").alias("typical"))
    return fitted.join(typical, "linked").select(*REGION, "observations", "linked_regions",
                                                 F.exp(F.col("effect") - F.col("typical")).alias("wait_ratio"))
