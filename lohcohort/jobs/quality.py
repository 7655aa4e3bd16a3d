"""Quality-control jobs: line accounting, odd inputs, re-exports, recurrent calls.

Each takes a session and an input-tables folder and returns a DataFrame; the
``<JOB>_SQL`` constants state the same result in the DuckDB dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.jobs.base_sql import COHORT_CTES, vaf_sql
from lohcohort.jobs.common import cohort, tables
from lohcohort.operators import exports, quality


def pair_qc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: lines read, sites, classes, unmatched, over-100, candidates, purity."""
    c = cohort(spark, tables_dir)
    used = exports.resolve_manifest(c.manifest).filter(F.col("valid"))
    return quality.pair_qc_summary(c.lines, c.analyzed_full, c.candidates, used, c.pairs)


PAIR_QC_SUMMARY_SQL = (
    COHORT_CTES
    + """
SELECT p.pair_id,
  CAST(coalesce(l.n_normal_lines, 0) AS BIGINT) AS n_normal_lines,
  CAST(coalesce(l.n_tumor_lines, 0) AS BIGINT) AS n_tumor_lines,
  CAST(coalesce(a.n_sites, 0) AS BIGINT) AS n_sites, CAST(coalesce(a.n_cis, 0) AS BIGINT) AS n_cis,
  CAST(coalesce(a.n_trans, 0) AS BIGINT) AS n_trans,
  CAST(coalesce(a.n_unclassified, 0) AS BIGINT) AS n_unclassified,
  CAST(coalesce(a.n_unmatched, 0) AS BIGINT) AS n_unmatched,
  CAST(coalesce(a.n_over_100, 0) AS BIGINT) AS n_over_100,
  CAST(coalesce(c.n_candidates, 0) AS BIGINT) AS n_candidates,
  s.purity_pct,
  EXISTS (SELECT 1 FROM valid_used u WHERE u.pair_id = p.pair_id AND u.role = 'tumor') AS has_tumor
FROM pairs p
LEFT JOIN (SELECT pair_id, count(*) FILTER (WHERE role = 'normal') AS n_normal_lines,
                  count(*) FILTER (WHERE role = 'tumor') AS n_tumor_lines FROM lines GROUP BY pair_id) l
  ON p.pair_id = l.pair_id
LEFT JOIN (SELECT pair_id, count(*) AS n_sites, count(*) FILTER (WHERE loh = 'CIS') AS n_cis,
                  count(*) FILTER (WHERE loh = 'TRANS') AS n_trans,
                  count(*) FILTER (WHERE loh = '') AS n_unclassified,
                  count(*) FILTER (WHERE NOT matched) AS n_unmatched,
                  count(*) FILTER (WHERE purity_pct > 100) AS n_over_100
           FROM analyzed_full GROUP BY pair_id) a ON p.pair_id = a.pair_id
LEFT JOIN (SELECT pair_id, count(*) AS n_candidates FROM candidates GROUP BY pair_id) c ON p.pair_id = c.pair_id
LEFT JOIN sample_purity s ON p.pair_id = s.pair_id
"""
)


def row_drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair and role: lines read, kept, and dropped by reason."""
    return quality.row_drop_audit(cohort(spark, tables_dir).lines)


ROW_DROP_AUDIT_SQL = (
    COHORT_CTES
    + f""",
flags AS (
  SELECT pair_id, role,
    gene IS NOT NULL AND gene IN ('CYP2D6', 'CYP1A2', 'CYP2C19', 'CYP3A4', 'CYP3A5', 'PMS2', 'SDHA') AS ex,
    coverage IS NOT NULL AND contains(coverage, 'CNV') AS cnv,
    {vaf_sql('coverage')} AS vaf
  FROM lines),
reasons AS (
  SELECT pair_id, role, ex, (NOT ex) AND cnv AS cnv_drop,
    (NOT ex) AND (NOT cnv) AND role = 'normal' AND (vaf IS NULL OR vaf < 0.45 OR vaf > 0.55) AS oor
  FROM flags)
SELECT pair_id, role, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(count(*) FILTER (WHERE ex) AS BIGINT) AS n_excluded_gene,
  CAST(count(*) FILTER (WHERE cnv_drop) AS BIGINT) AS n_cnv,
  CAST(count(*) FILTER (WHERE oor) AS BIGINT) AS n_out_of_range,
  CAST(count(*) FILTER (WHERE NOT ex AND NOT cnv_drop AND NOT oor) AS BIGINT) AS n_kept
FROM reasons GROUP BY pair_id, role
"""
)


def duplicate_position_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw positions repeated on cleaned lines of one pair and role."""
    return quality.duplicate_position_report(cohort(spark, tables_dir).clean_lines)


DUPLICATE_POSITION_REPORT_SQL = (
    COHORT_CTES
    + """
SELECT pair_id, role, pos_raw, CAST(count(*) AS BIGINT) AS n_lines,
       list(coverage ORDER BY coverage ASC NULLS LAST) AS coverages
FROM clean GROUP BY pair_id, role, pos_raw HAVING count(*) >= 2
"""
)


def unparseable_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines whose coverage yields no allele frequency."""
    return quality.unparseable_coverage_report(cohort(spark, tables_dir).clean_lines)


UNPARSEABLE_COVERAGE_REPORT_SQL = (
    COHORT_CTES
    + f"""
SELECT pair_id, role, line_no, coverage,
       CASE WHEN coverage IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM clean WHERE {vaf_sql('coverage')} IS NULL
"""
)


def reexport_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For tumors exported twice: positions whose frequency changed."""
    t = tables(spark, tables_dir)
    return quality.reexport_differences(t.manifest, t.calls)


def recurrent_candidate_loci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top twenty tumor-only loci by number of pairs."""
    return quality.recurrent_candidate_loci(cohort(spark, tables_dir).candidates)


RECURRENT_CANDIDATE_LOCI_SQL = (
    COHORT_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY n_pairs DESC, locus ASC) AS INTEGER) AS position, locus, n_pairs, n_genes
FROM (SELECT locus, CAST(count(DISTINCT pair_id) AS BIGINT) AS n_pairs, CAST(count(DISTINCT gene) AS BIGINT)
        AS n_genes
      FROM candidates WHERE locus IS NOT NULL GROUP BY locus)
ORDER BY n_pairs DESC, locus ASC LIMIT 20
"""
)


def approx_distinct_loci_per_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct loci per gene over every ingested line, sketched."""
    return quality.approx_distinct_loci_per_gene(cohort(spark, tables_dir).lines)


def approx_recurrent_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumor-only loci found in at least half a percent of the cohort's pairs."""
    c = cohort(spark, tables_dir)
    return quality.recurrent_candidates(c.candidates, c.pairs)
