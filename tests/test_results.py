"""Stored results: a later run replaces an earlier one, an interrupted run changes nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lohcohort import session
from lohcohort.sources.results import read_results, write_results


def test_only_complete_runs_replace_results(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="lohcohort-results-")
    names = ("one", "two")

    def stored():
        return [[r["v"] for r in table.collect()] for table in read_results(spark, folder, names).values()]

    with pytest.raises(FileNotFoundError):
        stored()
    rows = spark.range(1)
    fails = rows.select(F.raise_error(F.lit("stopped halfway")).cast("int").alias("v"))
    for value in (1, 2, 3):
        # A new process remembers none of the tables written before.
        monkeypatch.setattr(session, "_written", set())
        table = rows.select(F.lit(value).alias("v"))
        write_results({"one": table, "two": table}, folder)
        assert stored() == [[value], [value]]
        with pytest.raises(Exception, match="stopped halfway"):
            write_results({"one": rows.select(F.lit(9).alias("v")), "two": fails}, folder)
        assert stored() == [[value], [value]]
