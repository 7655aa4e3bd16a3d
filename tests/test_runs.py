"""The cohort run writes its stage tables; a rerun leaves exactly the same tables."""

from __future__ import annotations

import os
import tempfile

from lohcohort.plans.run import run_cohort
from lohcohort.sources.tables import CohortTables
from tests.frames import assert_same_rows

TABLES = ("quarantine", "lines", "paired", "candidates", "analyzed", "summary")


def test_rerun_gives_identical_tables(spark, data_root):
    t = CohortTables(spark, os.path.join(data_root, "odd"))
    folder = tempfile.mkdtemp(prefix="lohcohort-run-")
    first = {name: df.toPandas() for name, df in run_cohort(t.manifest, t.calls, folder).items()}
    second = run_cohort(t.manifest, t.calls, folder)
    for name in TABLES:
        again = spark.read.parquet(os.path.join(folder, name)).toPandas()
        assert_same_rows(again, first[name], list(first[name].columns))
        assert_same_rows(second[name].toPandas(), first[name])
    summary = first["summary"]
    assert summary.pair_id.is_unique
    manifest_pairs = t.manifest.select("pair_id").distinct().count()
    assert len(summary) == manifest_pairs


def test_quarantine_names_missing_headers(spark, data_root):
    t = CohortTables(spark, os.path.join(data_root, "odd"))
    written = run_cohort(t.manifest, t.calls, tempfile.mkdtemp(prefix="lohcohort-run-"))
    quarantined = written["quarantine"].collect()
    assert quarantined
    for row in quarantined:
        assert row["missing"]
    used = {r["file_path"] for r in written["lines"].select("file_path").distinct().collect()}
    assert not used & {r["file_path"] for r in quarantined}


def test_stored_table_is_built_once_and_kept(spark):
    from lohcohort.session import stored

    path = os.path.join(tempfile.mkdtemp(prefix="lohcohort-stage-"), "nested", "table")
    calls = []

    def build(value):
        def make():
            calls.append(value)
            return spark.createDataFrame([(value,)], "v int")

        return make

    first = stored(spark, path, build(1)).collect()
    second = stored(spark, path, build(2)).collect()
    assert [r["v"] for r in first] == [1] and [r["v"] for r in second] == [1]
    assert calls == [1]
    leftovers = [name for name in os.listdir(os.path.dirname(path)) if ".writing-" in name]
    assert leftovers == []
