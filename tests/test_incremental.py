"""Incremental and streaming jobs: batches in any order, replays and restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from lohcohort.jobs.common import state_folder
from lohcohort.plans.pipelines import Cohort
from lohcohort.sources.exclusion_store import ExclusionStore
from lohcohort.sources.tables import CohortTables
from lohcohort.streaming.incremental import (
    ArrivalLog,
    CuratedPurityStream,
    ExportStreamProcessor,
    PairResultsUpdater,
    file_stream,
)
from lohcohort.streaming.pair_table import PairTable
from lohcohort.operators import review
from tests import edge_pair
from tests.frames import assert_same_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="lohcohort-test-")


def test_pair_table_upsert_replaces_only_changed_pairs(spark):
    table = PairTable(spark, os.path.join(scratch(), "t"), "pair_id string, v double", buckets=4)
    first = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0)], "pair_id string, v double")
    table.upsert(first, first.select("pair_id"))
    change = spark.createDataFrame([("a", 9.0)], "pair_id string, v double")
    table.upsert(change, change.select("pair_id"))
    gone = spark.createDataFrame([("b",)], "pair_id string")
    table.upsert(spark.createDataFrame([], "pair_id string, v double"), gone)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 9.0)]


def test_upsert_batches_and_replay_match_full_run(spark, small_tables):
    manifest = spark.read.parquet(os.path.join(small_tables, "sample_manifest.parquet"))
    calls = spark.read.parquet(os.path.join(small_tables, "variant_calls.parquet"))
    full = Cohort(manifest, calls).summary.toPandas()
    updater = PairResultsUpdater(spark, scratch(), calls, manifest.schema)
    cut = manifest.agg(F.percentile_approx("uploaded_at", 0.5)).first()[0]
    early, late = manifest.filter(F.col("uploaded_at") <= cut), manifest.filter(F.col("uploaded_at") > cut)
    updater.apply(early, "early")
    updater.apply(late, "late")
    updater.apply(late, "late")  # the same batch again changes nothing
    updater.apply(late, "late-again")  # as does the same rows under a new id
    assert_same_rows(updater.result().toPandas(), full)


def write_chunks(spark, df, folder: str, name: str, parts: int) -> None:
    # Split one table into several files so a stream sees them as separate arrivals.
    for i, chunk in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"{name}{i:02d}.parquet"))


def test_export_stream_with_restart_matches_batch(spark):
    source = scratch()
    manifest, calls = edge_pair.manifest(spark), edge_pair.calls(spark)
    write_chunks(spark, manifest, source, "sample_manifest", 2)
    write_chunks(spark, calls, source, "variant_calls", 3)
    folder = scratch()
    for output, expected in (
        ("summary", Cohort(manifest, calls).summary),
        ("candidates", Cohort(manifest, calls).candidates.drop("rank")),
    ):
        for _ in range(2):  # the second run resumes from saved progress
            processor = ExportStreamProcessor(spark, os.path.join(folder, output), manifest.schema, calls.schema, output)
            query = processor.start(
                file_stream(spark, source, "sample_manifest", manifest.schema, max_files=1),
                file_stream(spark, source, "variant_calls", calls.schema, max_files=1),
            )
            query.awaitTermination()
            assert_same_rows(processor.result().toPandas(), expected.toPandas())


def test_candidate_withdrawn_when_normal_line_arrives(spark):
    source = scratch()
    manifest, calls = edge_pair.manifest(spark), edge_pair.calls(spark)
    case1 = calls.filter(F.col("hgvs_c") == "c.1A>G")
    manifest.write.parquet(os.path.join(source, "sample_manifest00.parquet"))
    case1.filter(F.col("file_path") == edge_pair.TUMOR_FILE).write.parquet(
        os.path.join(source, "variant_calls00.parquet")
    )
    processor = ExportStreamProcessor(spark, scratch(), manifest.schema, calls.schema, "candidates")

    def streams():
        return (
            file_stream(spark, source, "sample_manifest", manifest.schema),
            file_stream(spark, source, "variant_calls", calls.schema),
        )

    processor.start(*streams()).awaitTermination()
    assert processor.result().count() == 1
    case1.filter(F.col("file_path") == edge_pair.NORMAL_FILE).write.parquet(
        os.path.join(source, "variant_calls01.parquet")
    )
    processor.start(*streams()).awaitTermination()
    assert processor.result().count() == 0


def test_export_stream_logs_only_what_results_need(spark, small_tables, tmp_path):
    t = CohortTables(spark, small_tables)
    stream = ExportStreamProcessor(spark, str(tmp_path), t.manifest.schema, t.calls.schema)
    stream.process(stream.tagged(t.manifest, t.calls), 0)
    assert set(stream.lines_log.read().columns) == {"file_path", "line_no", "gene", "pos_raw", "hgvs_c", "coverage"}
    assert_same_rows(stream.result().toPandas(), Cohort.from_tables(t).summary.toPandas())


def test_curated_stream_matches_batch(spark):
    manifest, calls = edge_pair.manifest(spark), edge_pair.calls(spark)
    cohort = Cohort(manifest, calls)
    # Made-up reviewer log: a repeated entry, a null locus and an unknown pair.
    schema = "entry_id bigint, pair_id string, locus string, reviewer string, excluded_at timestamp"
    entries = spark.createDataFrame(
        [
            (1, edge_pair.PAIR, "chr1:g.100", "AB", None),
            (1, edge_pair.PAIR, "chr1:g.100", "AB", None),
            (2, edge_pair.PAIR, None, "CD", None),
            (3, "NO-SUCH-PAIR", "chr1:g.20", "AB", None),
            (4, edge_pair.PAIR, "chr4:g.1200", "CD", None),
        ],
        schema,
    )
    source = scratch()
    write_chunks(spark, entries, source, "locus_exclusions", 3)
    stream = CuratedPurityStream(spark, scratch(), cohort.analyzed, cohort.pairs, entries.schema)
    stream.start(file_stream(spark, source, "locus_exclusions", entries.schema, max_files=1)).awaitTermination()
    expected = review.curated_purity(cohort.analyzed, entries, cohort.pairs)
    assert_same_rows(stream.result().toPandas(), expected.toPandas())
    row = stream.result().first()
    assert row["n_removed"] == 3


def test_exclusion_store_ignores_applied_entries(spark):
    schema = "entry_id bigint, pair_id string, locus string, reviewer string, excluded_at timestamp"
    t1, t2 = datetime(2025, 1, 1), datetime(2025, 2, 1)
    first = spark.createDataFrame([(1, "P", "chr1:g.5", "ZZ", t1), (2, "P", None, "AB", t1)], schema)
    second = spark.createDataFrame([(1, "P", "chr1:g.5", "ZZ", t1), (3, "P", "chr1:g.5", "AB", t2)], schema)
    store = ExclusionStore(spark, scratch())
    store.append(first, "1")
    store.append(second, "2")
    merged = store.append(second, "2")
    rows = {r["locus"]: r for r in merged.collect()}
    assert rows["chr1:g.5"]["n_entries"] == 2
    assert rows["chr1:g.5"]["reviewers"] == ["AB", "ZZ"]
    assert rows["chr1:g.5"]["first_excluded_at"] == t1 and rows["chr1:g.5"]["last_excluded_at"] == t2
    assert rows[None]["n_entries"] == 1


def test_export_stream_in_any_arrival_order(spark, small_tables, tmp_path):
    """Batches with only manifest rows, nothing, then only lines, each after a restart."""
    t = CohortTables(spark, small_tables)
    pairs = t.manifest.select("pair_id").distinct().orderBy("pair_id").limit(3)
    manifest = t.manifest.join(pairs, "pair_id", "left_semi")
    lines = t.calls.join(manifest.select("file_path").distinct(), "file_path", "left_semi")
    expected = {tuple(r) for r in Cohort(manifest, lines).summary.collect()}
    for name, first, last in (("manifest", manifest, lines), ("lines", lines, manifest)):
        for batch_id, rows in enumerate((first, first.limit(0), last)):
            stream = ExportStreamProcessor(spark, str(tmp_path / name), t.manifest.schema, t.calls.schema)
            kept = rows if "pair_id" in rows.columns else t.manifest.limit(0)
            data = rows if "line_no" in rows.columns else t.calls.limit(0)
            stream.process(stream.tagged(kept, data), batch_id)
            stream.result().collect()
        assert {tuple(r) for r in stream.result().select(*Cohort(manifest, lines).summary.columns).collect()} == expected


def test_progress_starts_afresh_when_an_input_is_rewritten(spark, small_tables, tmp_path):
    folder = str(tmp_path / "tables")
    entries = CohortTables(spark, small_tables).exclusions
    entries.limit(5).coalesce(1).write.parquet(f"{folder}/locus_exclusions.parquet")
    names = ("locus_exclusions",)
    first = state_folder(spark, folder, "test", names)
    entries.limit(2).coalesce(1).write.mode("append").parquet(f"{folder}/locus_exclusions.parquet")
    assert state_folder(spark, folder, "test", names) == first
    entries.limit(3).coalesce(1).write.mode("overwrite").parquet(f"{folder}/locus_exclusions.parquet")
    assert state_folder(spark, folder, "test", names) != first


def test_logged_lines_are_found_without_moving_any(spark, tmp_path):
    log = ArrivalLog(spark, str(tmp_path / "lines"), "file_path string, line_no int", bucket_column="file_path")
    log.write(spark.createDataFrame([(f"f{i}", 1) for i in range(200)], "file_path string, line_no int"), 0)
    near = log.read_near(spark.createDataFrame([("f7",)], "file_path string"))
    found = {r["file_path"] for r in near.collect()}
    assert "f7" in found and len(found) < 50
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
