"""Per-pair display order as an explicit ``rank`` column.

Results are sets of rows; the order a reader sees is carried by a 1-based ``rank``
within each pair, with every sort key stated so ties break the same way on every
run and partitioning.

A pair holds the lines of one panel, so its rows stay few however large the cohort
grows; the window sorts each pair in one task and spills to disk if it must.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_last(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def rank_within(df: DataFrame, order: Sequence[Column], partition: str = "pair_id", name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` per ``partition`` following ``order``."""
    window = Window.partitionBy(partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window).cast("long"))
