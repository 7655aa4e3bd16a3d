"""Jobs that build the cohort tables and the line-level steps they are made of.

Each job takes a session and a folder holding the input tables and returns a
DataFrame. Jobs whose purpose is a stored table write it under the session's
shared checkpoint folder (overwriting on rerun) and return it read back.

Next to each job, where a statement in SQL can say what it returns, a constant
``<JOB>_SQL`` holds that statement in the DuckDB dialect over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.jobs.base_sql import COHORT_CTES, chrom_num_sql, clean_sql, locus_sql, pos_num_sql, vaf_sql
from lohcohort.jobs.common import cohort, results_folder, shared_results_folder, tables
from lohcohort.operators import display, exports, variants
from lohcohort.plans import pipelines
from lohcohort.plans.run import LINE_COLUMNS, run_cohort
from lohcohort.session import write_table
from lohcohort.sources.export_files import parse_exports
from lohcohort.sources.results import new_version, publish, read_results, write_results
from lohcohort.sources.tables import read_table

PAIRED_OUT = variants.PAIRED_COLUMNS
LINE_OUT = LINE_COLUMNS


def ingest_variant_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines of every usable export; writes the lines and the quarantined files."""
    c = cohort(spark, tables_dir)
    folder = results_folder(spark, tables_dir, "ingest")
    write_table(c.quarantine, f"{folder}/quarantine")
    return write_table(c.lines.select(*LINE_OUT), f"{folder}/lines")


INGEST_VARIANT_EXPORTS_SQL = COHORT_CTES + "SELECT * FROM lines"


def build_paired_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heterozygous normal sites joined to their tumor lines; written as a table."""
    c = cohort(spark, tables_dir)
    folder = results_folder(spark, tables_dir, "paired")
    return write_table(c.paired.select(*PAIRED_OUT), folder)


BUILD_PAIRED_SITES_SQL = COHORT_CTES + f"SELECT {', '.join(PAIRED_OUT)} FROM paired"


def build_somatic_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumor-only candidates per pair, ranked by locus text; written as a table."""
    c = cohort(spark, tables_dir)
    return write_table(c.candidates, results_folder(spark, tables_dir, "candidates"))


BUILD_SOMATIC_CANDIDATES_SQL = COHORT_CTES + "SELECT * FROM candidates"


def build_somatic_candidates_rescued(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates plus calls faint in the normal and present in the tumor; written."""
    c = cohort(spark, tables_dir)
    return write_table(c.candidates_rescued, results_folder(spark, tables_dir, "candidates_rescued"))


BUILD_SOMATIC_CANDIDATES_RESCUED_SQL = COHORT_CTES + "SELECT * FROM candidates_rescued"


def build_analyzed_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized, classified sites with purity and expected frequencies; written."""
    c = cohort(spark, tables_dir)
    return write_table(c.analyzed, results_folder(spark, tables_dir, "analyzed"))


BUILD_ANALYZED_SITES_SQL = COHORT_CTES + "SELECT * FROM analyzed"


def cohort_purity_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole analysis, stage by stage into stored tables; returns the pair summary.

    The tables replace those of earlier runs once all are complete.
    """
    t = tables(spark, tables_dir)
    version = new_version(shared_results_folder(spark, tables_dir, "run"))
    written = run_cohort(t.manifest, t.calls, version)
    publish(spark, version)
    return written["summary"]


COHORT_PURITY_RUN_SQL = (
    COHORT_CTES
    + """
SELECT p.pair_id, s.purity_pct,
       CAST(coalesce(a.n_sites, 0) AS BIGINT) AS n_sites,
       CAST(coalesce(a.n_cis, 0) AS BIGINT) AS n_cis,
       CAST(coalesce(a.n_trans, 0) AS BIGINT) AS n_trans,
       CAST(coalesce(c.n_candidates, 0) AS BIGINT) AS n_candidates
FROM pairs p
LEFT JOIN sample_purity s ON p.pair_id = s.pair_id
LEFT JOIN (SELECT pair_id, count(*) AS n_sites, count(*) FILTER (WHERE loh = 'CIS') AS n_cis,
                  count(*) FILTER (WHERE loh = 'TRANS') AS n_trans
           FROM analyzed GROUP BY pair_id) a ON p.pair_id = a.pair_id
LEFT JOIN (SELECT pair_id, count(*) AS n_candidates FROM candidates GROUP BY pair_id) c ON p.pair_id = c.pair_id
"""
)


def results_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write paired sites, candidates and analyzed sites to one folder; reload analyzed."""
    c = cohort(spark, tables_dir)
    folder = shared_results_folder(spark, tables_dir, "round_trip")
    write_results(
        {"paired": c.paired.select(*PAIRED_OUT), "candidates": c.candidates, "analyzed": c.analyzed}, folder
    )
    return read_results(spark, folder)["analyzed"]


RESULTS_ROUND_TRIP_SQL = BUILD_ANALYZED_SITES_SQL


def read_variant_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every manifest file, all 24 fields cleaned."""
    t = tables(spark, tables_dir)
    return exports.read_variant_exports(t.manifest, t.calls)


READ_VARIANT_EXPORTS_SQL = f"""
SELECT m.pair_id, m.role, c.file_path, c.line_no,
       {", ".join(f"{clean_sql('c.' + name)} AS {name}" for name in exports.ALL_FIELDS)}
FROM (SELECT DISTINCT * FROM variant_calls) c
JOIN (SELECT DISTINCT pair_id, role, file_path FROM sample_manifest) m ON c.file_path = m.file_path
"""


def read_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of whole export files delivered as raw text, all 24 fields cleaned."""
    return parse_exports(read_table(spark, tables_dir, "export_texts"))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields of each file with spaces replaced by dots."""
    return exports.normalize_headers(tables(spark, tables_dir).manifest)


NORMALIZE_HEADERS_SQL = """
SELECT file_path, CAST(pos AS INTEGER) AS position, header, replace(header, ' ', '.') AS name
FROM (
  SELECT file_path, unnest(string_split(header_line, chr(9))) AS header,
         unnest(range(1, len(string_split(header_line, chr(9))) + 1)) AS pos
  FROM (SELECT DISTINCT file_path, header_line FROM sample_manifest))
"""


def select_variant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: whether its header has the nine kept columns, and which are missing."""
    return exports.select_variant_columns(tables(spark, tables_dir).manifest)


SELECT_VARIANT_COLUMNS_SQL = f"""
SELECT file_path, len(missing) = 0 AS valid, missing
FROM (
  SELECT file_path,
         list_filter({[h for h in exports.REQUIRED_HEADERS]},
                     lambda x: NOT list_contains(string_split(header_line, chr(9)), x)) AS missing
  FROM (SELECT DISTINCT file_path, header_line FROM sample_manifest))
"""


def _line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort(spark, tables_dir).lines.select(*LINE_OUT)


def exclude_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested lines without the excluded genes (null genes kept)."""
    return variants.exclude_genes(_line_job(spark, tables_dir))


EXCLUDE_GENES_SQL = (
    COHORT_CTES
    + "SELECT * FROM lines WHERE gene IS NULL OR gene NOT IN "
    "('CYP2D6', 'CYP1A2', 'CYP2C19', 'CYP3A4', 'CYP3A5', 'PMS2', 'SDHA')"
)


def drop_cnv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested lines without copy-number lines (null coverage kept)."""
    return variants.drop_cnv(_line_job(spark, tables_dir))


DROP_CNV_SQL = COHORT_CTES + "SELECT * FROM lines WHERE coverage IS NULL OR NOT contains(coverage, 'CNV')"


def pair_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal lines left-joined to tumor lines on the raw position, per pair."""
    return variants.pair_variants(cohort(spark, tables_dir).clean_lines).drop("matched")


PAIR_VARIANTS_SQL = (
    COHORT_CTES
    + """
SELECT pair_id, pos_raw, gene_normal, hgvs_c_normal, coverage_normal, gene_tumor, hgvs_c_tumor, coverage_tumor
FROM paired_all
"""
)


def tumor_only_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumor lines whose raw position is on no cleaned normal line of the pair."""
    calls = variants.tumor_only_calls(cohort(spark, tables_dir).clean_lines)
    return calls.select("pair_id", "line_no", "pos_raw", "gene", "hgvs_c", "coverage")


TUMOR_ONLY_CALLS_SQL = COHORT_CTES + "SELECT pair_id, line_no, pos_raw, gene, hgvs_c, coverage FROM tumor_only"


def add_locus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short locus of each ingested line."""
    lines = cohort(spark, tables_dir).lines
    return variants.add_locus(lines).select("pair_id", "role", "line_no", "pos_raw", "locus")


ADD_LOCUS_SQL = COHORT_CTES + f"SELECT pair_id, role, line_no, pos_raw, {locus_sql('pos_raw')} AS locus FROM lines"


def add_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chromosome number and base position of each ingested line's locus."""
    lines = cohort(spark, tables_dir).lines
    located = variants.add_coordinates(variants.add_locus(lines))
    return located.select("pair_id", "role", "line_no", "locus", "chrom_num", "pos_num")


ADD_COORDINATES_SQL = (
    COHORT_CTES
    + f"""
SELECT pair_id, role, line_no, locus, {chrom_num_sql('locus')} AS chrom_num, {pos_num_sql('locus')} AS pos_num
FROM (SELECT *, {locus_sql('pos_raw')} AS locus FROM lines)
"""
)


def add_vaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allele frequency of each ingested line, null-keeping and zero-defaulting."""
    lines = variants.add_vaf(cohort(spark, tables_dir).lines)
    return lines.select(
        "pair_id", "role", "line_no", "coverage", "vaf", F.coalesce(F.col("vaf"), F.lit(0.0)).alias("vaf_or_zero")
    )


ADD_VAF_SQL = (
    COHORT_CTES
    + f"""
SELECT pair_id, role, line_no, coverage, vaf, coalesce(vaf, 0.0) AS vaf_or_zero
FROM (SELECT *, {vaf_sql('coverage')} AS vaf FROM lines)
"""
)


def keep_heterozygous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired rows whose normal frequency lies in the heterozygous range."""
    paired_all = cohort(spark, tables_dir).paired_all
    return variants.keep_heterozygous(paired_all).select(*PAIRED_OUT)


KEEP_HETEROZYGOUS_SQL = BUILD_PAIRED_SITES_SQL


def rescue_low_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls faint in the normal yet present in the tumor, with tumor-side fields."""
    return variants.rescue_low_normal(cohort(spark, tables_dir).paired_all)


RESCUE_LOW_NORMAL_SQL = COHORT_CTES + "SELECT * FROM rescued"


def merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct union of tumor-only and rescued calls."""
    c = cohort(spark, tables_dir)
    tumor_only = variants.tumor_only_candidates(c.measured_calls)
    return variants.merge_candidates(tumor_only, variants.rescue_low_normal(c.paired_all))


MERGE_CANDIDATES_SQL = (
    COHORT_CTES + "SELECT DISTINCT * FROM (SELECT * FROM tumor_only_rows UNION ALL SELECT * FROM rescued)"
)


def sort_by_locus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged candidates ranked by locus text ascending (byte order)."""
    merged = merge_candidates(spark, tables_dir)
    return display.sort_by_locus(merged).select(*pipelines.CANDIDATE_RANKED_COLUMNS)


SORT_BY_LOCUS_SQL = BUILD_SOMATIC_CANDIDATES_RESCUED_SQL
