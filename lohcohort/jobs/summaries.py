"""Jobs summarizing analyzed sites per pair and across the cohort.

Each takes a session and an input-tables folder and returns a DataFrame; the
``<JOB>_SQL`` constants state the same result in the DuckDB dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.jobs.base_sql import COHORT_CTES, round2_sql
from lohcohort.jobs.common import cohort, results_folder, tables
from lohcohort.operators import cohort as cohort_ops
from lohcohort.operators import exports, summary
from lohcohort.session import write_table


def box_sql(source: str, keys: str, value: str, lo: float, hi: float, around_box: bool = False) -> str:
    """Box statistics per ``keys`` of ``value`` in ``source``, kept within [lo, hi]."""
    inside = f"{value} >= q25 - 1.5 * (q75 - q25) AND {value} <= q75 + 1.5 * (q75 - q25)"
    return f"""(
  SELECT {keys}, CAST(count(*) AS BIGINT) AS n_box,
         {'least(q25, ' if around_box else '('}min({value}) FILTER (WHERE {inside})) AS lower_whisker, q25, median, q75,
         {'greatest(q75, ' if around_box else '('}max({value}) FILTER (WHERE {inside})) AS upper_whisker,
         CAST(count(*) FILTER (WHERE NOT ({inside})) AS BIGINT) AS n_outliers
  FROM (SELECT * FROM {source} WHERE {value} BETWEEN {lo} AND {hi}) k
  JOIN (SELECT {keys}, quantile_cont({value}, 0.25) AS q25, quantile_cont({value}, 0.5) AS median,
               quantile_cont({value}, 0.75) AS q75
        FROM {source} WHERE {value} BETWEEN {lo} AND {hi} GROUP BY {keys}) q USING ({keys})
  GROUP BY {keys}, q25, median, q75)"""


MEAN_OF_HUNDREDTHS = "CAST(sum(CAST(round(purity_pct * 100) AS BIGINT)) AS DOUBLE) / CAST(count(purity_pct) * 100 AS DOUBLE)"

EXPECTED_LONG_CTE = """
expected_long AS (
  SELECT pair_id, rank, gene, 'LOH TRANS' AS category, vaf_exp_loh AS vaf FROM analyzed
  WHERE vaf_exp_loh IS NOT NULL AND vaf_exp_no_loh IS NOT NULL
  UNION ALL
  SELECT pair_id, rank, gene, 'PAS DE LOH' AS category, vaf_exp_no_loh AS vaf FROM analyzed
  WHERE vaf_exp_loh IS NOT NULL AND vaf_exp_no_loh IS NOT NULL
)"""


def sample_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline result: each pair's tumor purity and the sites it averages."""
    return cohort(spark, tables_dir).sample_purity


SAMPLE_PURITY_SQL = COHORT_CTES + "SELECT * FROM sample_purity"


def purity_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample SD of site purity per pair and class."""
    by_class = summary.purity_by_class(cohort(spark, tables_dir).analyzed)
    return by_class.select("pair_id", "loh", F.col("n").cast("long"), "mean_pct", "sd_pct")


PURITY_BY_CLASS_SQL = (
    COHORT_CTES
    + f"""
SELECT pair_id, loh, CAST(count(*) AS BIGINT) AS n, {MEAN_OF_HUNDREDTHS} AS mean_pct, stddev_samp(purity_pct) AS sd_pct
FROM analyzed WHERE purity_pct IS NOT NULL GROUP BY pair_id, loh
"""
)


def list_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct genes of informative sites per pair, by first appearance."""
    return summary.list_genes(cohort(spark, tables_dir).analyzed)


LIST_GENES_SQL = (
    COHORT_CTES
    + """
SELECT pair_id, gene, first_rank,
       CAST(row_number() OVER (PARTITION BY pair_id ORDER BY first_rank) AS BIGINT) AS gene_order
FROM (SELECT pair_id, gene, min(rank) AS first_rank FROM analyzed
      WHERE loh IN ('CIS', 'TRANS') GROUP BY pair_id, gene)
"""
)


def purity_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of site purity per pair and class."""
    return summary.purity_box_stats(cohort(spark, tables_dir).analyzed)


PURITY_BOX_STATS_SQL = (
    COHORT_CTES
    + f""",
vals AS (SELECT pair_id, loh, purity_pct FROM analyzed WHERE purity_pct IS NOT NULL),
moments AS (SELECT pair_id, loh, CAST(count(*) AS BIGINT) AS n, {MEAN_OF_HUNDREDTHS} AS mean_pct,
                   stddev_samp(purity_pct) AS sd_pct FROM vals GROUP BY pair_id, loh),
box AS {box_sql('vals', 'pair_id, loh', 'purity_pct', 0, 100, around_box=True)}
SELECT m.pair_id, m.loh, m.n, m.mean_pct, m.sd_pct, sqrt(coalesce(b.n_box, 0)) AS width,
       CAST(coalesce(b.n_box, 0) AS BIGINT) AS n_box, b.lower_whisker, b.q25, b.median, b.q75, b.upper_whisker,
       b.n_outliers
FROM moments m LEFT JOIN box b ON m.pair_id = b.pair_id AND m.loh = b.loh
"""
)


def expected_vaf_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of expected somatic frequencies per pair and category."""
    return summary.expected_vaf_box_stats(cohort(spark, tables_dir).analyzed)


EXPECTED_VAF_BOX_STATS_SQL = (
    COHORT_CTES
    + f""",{EXPECTED_LONG_CTE},
counts AS (SELECT pair_id, category, CAST(count(*) AS BIGINT) AS n FROM expected_long GROUP BY ALL),
box AS {box_sql('expected_long', 'pair_id, category', 'vaf', 0, 1)}
SELECT c.pair_id, c.category, c.n, CAST(coalesce(b.n_box, 0) AS BIGINT) AS n_box, b.lower_whisker, b.q25,
       b.median, b.q75, b.upper_whisker, b.n_outliers
FROM counts c LEFT JOIN box b ON c.pair_id = b.pair_id AND c.category = b.category
"""
)


def compare_to_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate's tumor frequency beside its pair's expected distributions."""
    c = cohort(spark, tables_dir)
    return summary.compare_to_expected(c.candidates, c.analyzed)


COMPARE_TO_EXPECTED_SQL = (
    COHORT_CTES
    + f""",{EXPECTED_LONG_CTE},
box AS {box_sql('expected_long', 'pair_id, category', 'vaf', 0, 1)}
SELECT c.pair_id, c.rank, c.locus, c.vaf_tumor AS vaf, cat.category,
       CAST(coalesce(b.n_box, 0) AS BIGINT) AS n_box, b.lower_whisker, b.q25, b.median, b.q75,
       b.upper_whisker, b.n_outliers
FROM candidates c
CROSS JOIN (VALUES ('LOH TRANS'), ('PAS DE LOH')) cat(category)
LEFT JOIN box b ON c.pair_id = b.pair_id AND cat.category = b.category
"""
)


def sample_expected_vaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From each pair's purity: germline CIS and somatic-under-LOH frequencies."""
    return summary.sample_expected_vaf(cohort(spark, tables_dir).sample_purity)


SAMPLE_EXPECTED_VAF_SQL = (
    COHORT_CTES
    + f"""
SELECT pair_id, purity_pct, {round2_sql('(100 - purity_pct) / (200 - purity_pct)')} AS germline_cis,
       purity_pct / (purity_pct + 2 * (100 - purity_pct)) AS somatic_loh
FROM sample_purity
"""
)


def add_summary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels for each pair's purity and per-class mean and spread."""
    c = cohort(spark, tables_dir)
    return summary.add_summary_labels(summary.purity_by_class(c.analyzed), c.sample_purity)


def purity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site report with class and pair purity alongside; written as a table."""
    report = summary.purity_report(cohort(spark, tables_dir).analyzed)
    return write_table(report, results_folder(spark, tables_dir, "purity_report"))


PURITY_REPORT_SQL = (
    COHORT_CTES
    + f"""
SELECT a.pair_id, a.rank, a.locus, a.gene, a.vaf_normal, a.vaf_tumor_norm, a.loh, a.purity_pct,
       k.class_mean, k.class_sd, s.purity_pct AS sample_purity
FROM analyzed a
LEFT JOIN (SELECT pair_id, loh, {MEAN_OF_HUNDREDTHS} AS class_mean, stddev_samp(purity_pct) AS class_sd
           FROM analyzed WHERE purity_pct IS NOT NULL AND loh IN ('CIS', 'TRANS') GROUP BY pair_id, loh) k
  ON a.pair_id = k.pair_id AND a.loh = k.loh
LEFT JOIN sample_purity s ON a.pair_id = s.pair_id
"""
)


def loh_by_chromosome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified-site counts and mean purity per pair and chromosome."""
    by_chrom = summary.loh_by_chromosome(cohort(spark, tables_dir).analyzed)
    return by_chrom.select(
        "pair_id",
        "chromosome",
        *[F.col(c).cast("long").alias(c) for c in ("n_sites", "n_cis", "n_trans")],
        "mean_purity",
    )


LOH_BY_CHROMOSOME_SQL = (
    COHORT_CTES
    + """
SELECT pair_id, regexp_extract(locus, '^chr([^:]+):', 1) AS chromosome, CAST(count(*) AS BIGINT) AS n_sites,
       CAST(count(*) FILTER (WHERE loh = 'CIS') AS BIGINT) AS n_cis,
       CAST(count(*) FILTER (WHERE loh = 'TRANS') AS BIGINT) AS n_trans,
       CAST(sum(CAST(round(purity_pct * 100) AS BIGINT)) FILTER (WHERE loh IN ('CIS', 'TRANS')) AS DOUBLE)
         / CAST(count(*) FILTER (WHERE loh IN ('CIS', 'TRANS')) * 100 AS DOUBLE) AS mean_purity
FROM analyzed WHERE locus IS NOT NULL GROUP BY ALL
"""
)


def cohort_purity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distribution of pair purity across the whole cohort (one row)."""
    return cohort_ops.cohort_purity_distribution(cohort(spark, tables_dir).sample_purity)


COHORT_PURITY_DISTRIBUTION_SQL = (
    COHORT_CTES
    + """
SELECT CAST(count(*) AS BIGINT) AS n_pairs, CAST(count(purity_pct) AS BIGINT) AS n_estimated,
       avg(purity_pct) AS mean, min(purity_pct) AS min, quantile_cont(purity_pct, 0.25) AS q25,
       quantile_cont(purity_pct, 0.5) AS median, quantile_cont(purity_pct, 0.75) AS q75, max(purity_pct) AS max
FROM sample_purity
"""
)


def approx_cohort_purity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of pair purity with a fixed-size sketch."""
    return cohort_ops.approx_quantiles(cohort(spark, tables_dir).sample_purity)


def shared_normal_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal files listed for two or more pairs."""
    shared = cohort_ops.shared_normal_files(tables(spark, tables_dir).manifest)
    return shared.select("file_path", F.col("n_pairs").cast("long"), "pair_ids")


SHARED_NORMAL_FILES_SQL = """
SELECT file_path, CAST(count(*) AS BIGINT) AS n_pairs, list_sort(list(pair_id)) AS pair_ids
FROM (SELECT DISTINCT file_path, pair_id FROM sample_manifest WHERE role = 'normal')
GROUP BY file_path HAVING count(*) >= 2
"""


def replicate_purity_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of purity across tumor replicates sharing one normal file."""
    c = cohort(spark, tables_dir)
    used = exports.resolve_manifest(c.manifest).filter(F.col("valid") & (F.col("role") == "normal"))
    return cohort_ops.replicate_purity_spread(used.select("pair_id", "file_path"), c.sample_purity)


REPLICATE_PURITY_SPREAD_SQL = (
    COHORT_CTES
    + """
SELECT n.file_path AS normal_file, CAST(count(*) AS BIGINT) AS n_pairs,
       CAST(count(s.purity_pct) AS BIGINT) AS n_estimated, min(s.purity_pct) AS min_purity,
       max(s.purity_pct) AS max_purity, avg(s.purity_pct) AS mean_purity, stddev_samp(s.purity_pct) AS sd_purity
FROM valid_used n LEFT JOIN sample_purity s ON n.pair_id = s.pair_id
WHERE n.role = 'normal'
GROUP BY n.file_path HAVING count(*) >= 2
"""
)


def purity_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's purity with a standard error and 95% interval from its site purities."""
    c = cohort(spark, tables_dir)
    return summary.purity_confidence(c.analyzed, c.pairs)


PURITY_CONFIDENCE_SQL = (
    COHORT_CTES
    + f"""
SELECT p.pair_id, CAST(coalesce(m.n_used, 0) AS BIGINT) AS n_used, m.purity_pct, m.sd_pct,
       m.sd_pct / sqrt(m.n_used) AS se_pct,
       m.purity_pct - {summary.Z_95} * m.sd_pct / sqrt(m.n_used) AS ci_low,
       m.purity_pct + {summary.Z_95} * m.sd_pct / sqrt(m.n_used) AS ci_high
FROM pairs p LEFT JOIN (
  SELECT pair_id, count(*) AS n_used, {MEAN_OF_HUNDREDTHS} AS purity_pct, stddev_samp(purity_pct) AS sd_pct
  FROM analyzed WHERE loh IN ('CIS', 'TRANS') GROUP BY pair_id) m ON p.pair_id = m.pair_id
"""
)


def class_disagreement_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose CIS and TRANS mean purities differ by more than 20 points."""
    return summary.class_disagreement(cohort(spark, tables_dir).analyzed)


CLASS_DISAGREEMENT_PAIRS_SQL = (
    COHORT_CTES
    + f""",
by_class AS (
  SELECT pair_id, loh, count(*) AS n, {MEAN_OF_HUNDREDTHS} AS mean_pct
  FROM analyzed WHERE purity_pct IS NOT NULL GROUP BY pair_id, loh)
SELECT c.pair_id, CAST(c.n AS BIGINT) AS n_cis, c.mean_pct AS cis_mean, CAST(t.n AS BIGINT) AS n_trans,
       t.mean_pct AS trans_mean, t.mean_pct - c.mean_pct AS gap
FROM by_class c JOIN by_class t ON c.pair_id = t.pair_id AND c.loh = 'CIS' AND t.loh = 'TRANS'
WHERE abs(t.mean_pct - c.mean_pct) > {summary.CLASS_GAP_POINTS}
"""
)
