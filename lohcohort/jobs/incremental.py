"""Jobs that keep per-pair results current as inputs arrive.

``upsert_pair_results`` applies the manifest in batches of ascending upload time;
the three streaming jobs read their inputs as file streams and run until every
available file is consumed. Progress and results live under the session's shared
checkpoint folder, so running a job again resumes from its saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.jobs.base_sql import COHORT_CTES
from lohcohort.jobs.common import cohort, results_folder, state_folder, tables
from lohcohort.jobs.core import COHORT_PURITY_RUN_SQL
from lohcohort.jobs.review import CURATED_SAMPLE_PURITY_SQL
from lohcohort.session import write_table
from lohcohort.sources.tables import fingerprint
from lohcohort.streaming.incremental import (
    CuratedPurityStream,
    ExportStreamProcessor,
    PairResultsUpdater,
    file_stream,
)
from lohcohort.streaming.revisions import PurityRevisions


_EXPORTS = ("sample_manifest", "variant_calls")


def upsert_pair_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the manifest one upload year at a time, recomputing only changed pairs."""
    t = tables(spark, tables_dir)
    manifest = t.manifest
    updater = PairResultsUpdater(
        spark, state_folder(spark, tables_dir, "upserts", _EXPORTS), t.calls, manifest.schema
    )
    year = F.year("uploaded_at")
    years = sorted(r[0] for r in manifest.select(year.alias("y")).distinct().collect() if r[0] is not None)
    for y in years:
        updater.apply(manifest.filter(year == y), batch_id=str(y))
    undated = manifest.filter(F.col("uploaded_at").isNull())
    if not undated.isEmpty():
        updater.apply(undated, batch_id="undated")
    return updater.result()


def purity_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of each pair's purity, extended one upload year at a time."""
    t = tables(spark, tables_dir)
    kept = PurityRevisions(spark, state_folder(spark, tables_dir, "revisions", _EXPORTS), t.calls, t.manifest.schema)
    year = F.year("uploaded_at")
    for (y,) in t.manifest.filter(year.isNotNull()).select(year.alias("y")).distinct().orderBy("y").collect():
        kept.apply(t.manifest.filter(year == y), y)
    return kept.result()


def _export_stream(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    t = tables(spark, tables_dir)
    manifest_schema, calls_schema = t.manifest.schema, t.calls.schema
    processor = ExportStreamProcessor(
        spark, state_folder(spark, tables_dir, f"exports_{output}", _EXPORTS), manifest_schema, calls_schema, output
    )
    query = processor.start(
        file_stream(spark, tables_dir, "sample_manifest", manifest_schema),
        file_stream(spark, tables_dir, "variant_calls", calls_schema),
    )
    query.awaitTermination()
    return processor.result()


def streaming_sample_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's purity kept current from streaming manifest rows and export lines."""
    return _export_stream(spark, tables_dir, "summary")


def streaming_somatic_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's tumor-only candidates kept current from streaming exports."""
    return _export_stream(spark, tables_dir, "candidates")


def candidate_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each tumor-only candidate entered and left its pair's list, from streaming exports."""
    return _export_stream(spark, tables_dir, "changes")


def streaming_curated_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated purity per pair, updated as reviewer exclusions stream in."""
    c = cohort(spark, tables_dir)
    analyzed = write_table(c.analyzed, results_folder(spark, tables_dir, "analyzed"))
    exclusion_schema = tables(spark, tables_dir).exclusions.schema
    stream = CuratedPurityStream(
        spark, state_folder(spark, tables_dir, f"curated-{fingerprint(spark, tables_dir, _EXPORTS)}", ("locus_exclusions",)), analyzed, c.pairs, exclusion_schema
    )
    query = stream.start(file_stream(spark, tables_dir, "locus_exclusions", exclusion_schema))
    query.awaitTermination()
    return stream.result()


UPSERT_PAIR_RESULTS_SQL = COHORT_PURITY_RUN_SQL
STREAMING_SAMPLE_PURITY_SQL = COHORT_PURITY_RUN_SQL
STREAMING_SOMATIC_CANDIDATES_SQL = COHORT_CTES + "SELECT DISTINCT pair_id, locus, gene, hgvs_c, vaf_tumor FROM candidates"
STREAMING_CURATED_PURITY_SQL = CURATED_SAMPLE_PURITY_SQL

# Each upload time of a pair as a pair of its own, with all rows uploaded by then.
_MOMENTS_CTE = """
WITH moments AS (
  SELECT pair_id, uploaded_at AS moment, pair_id || '@' || epoch_us(uploaded_at) AS moment_id,
         row_number() OVER w AS number, lead(uploaded_at) OVER w AS next_at
  FROM (SELECT DISTINCT pair_id, uploaded_at FROM sample_manifest) WINDOW w AS (PARTITION BY pair_id ORDER BY uploaded_at)
),
uploaded AS (
  SELECT m.moment_id AS pair_id, s.role, s.file_path, s.uploaded_at, s.header_line
  FROM sample_manifest s JOIN moments m ON s.pair_id = m.pair_id AND s.uploaded_at <= m.moment
),"""


def _at_moments(sql: str) -> str:
    return sql.replace("FROM sample_manifest", "FROM uploaded").replace("\nWITH", _MOMENTS_CTE, 1)


PURITY_REVISIONS_SQL = _at_moments(COHORT_CTES) + """,
counts AS (SELECT pair_id, count(*) AS n_sites, count(*) FILTER (WHERE loh = 'CIS') AS n_cis, count(*) FILTER (WHERE loh = 'TRANS') AS n_trans
           FROM analyzed GROUP BY pair_id)
SELECT m.pair_id, timezone('UTC', m.moment) AS valid_from, timezone('UTC', m.next_at) AS valid_to,
       n.file_path AS normal_file, t.file_path AS tumor_file, s.purity_pct, coalesce(c.n_sites, 0) AS n_sites, coalesce(c.n_cis, 0) AS n_cis,
       coalesce(c.n_trans, 0) AS n_trans, (SELECT count(*) FROM candidates k WHERE k.pair_id = m.moment_id) AS n_candidates
FROM moments m
LEFT JOIN valid_used n ON n.pair_id = m.moment_id AND n.role = 'normal'
LEFT JOIN valid_used t ON t.pair_id = m.moment_id AND t.role = 'tumor'
LEFT JOIN sample_purity s ON s.pair_id = m.moment_id LEFT JOIN counts c ON c.pair_id = m.moment_id
"""
CANDIDATE_CHANGE_LOG_SQL = _at_moments(COHORT_CTES) + """,
listed AS (SELECT m.pair_id, m.number, c.locus, c.gene, c.hgvs_c, c.vaf_tumor FROM candidates c JOIN moments m ON m.moment_id = c.pair_id),
added AS (SELECT * FROM listed EXCEPT SELECT pair_id, number + 1, locus, gene, hgvs_c, vaf_tumor FROM listed),
withdrawn AS (SELECT pair_id, number + 1 AS number, locus, gene, hgvs_c, vaf_tumor FROM listed EXCEPT SELECT * FROM listed)
SELECT c.pair_id, timezone('UTC', m.moment) AS changed_at, c.change, c.locus, c.gene, c.hgvs_c, c.vaf_tumor
FROM (SELECT *, 'added' AS change FROM added UNION ALL SELECT *, 'withdrawn' FROM withdrawn) c
JOIN moments m ON m.pair_id = c.pair_id AND m.number = c.number
"""
