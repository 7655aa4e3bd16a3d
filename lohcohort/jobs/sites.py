"""Jobs over analyzed sites: the per-site steps, display orders and site flags.

Each takes a session and an input-tables folder and returns a DataFrame; the
``<JOB>_SQL`` constants state the same result in the DuckDB dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.jobs.base_sql import COHORT_CTES
from lohcohort.jobs.common import cohort
from lohcohort.operators import display, loh, summary
from lohcohort.operators.review import keep_informative as keep_informative_rows
from lohcohort.plans.pipelines import ANALYZED_COLUMNS

SEARCH_TEXT = "G.1"


def _analyzed_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort(spark, tables_dir).analyzed_full


def normalize_vaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumor frequency rescaled to a one-half normal frequency, per paired site."""
    return _analyzed_full(spark, tables_dir).select("pair_id", "rank", "vaf_normal", "vaf_tumor", "vaf_tumor_norm")


NORMALIZE_VAF_SQL = COHORT_CTES + "SELECT pair_id, rank, vaf_normal, vaf_tumor, vaf_tumor_norm FROM analyzed_full"


def classify_loh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TRANS, CIS or '' per paired site."""
    return _analyzed_full(spark, tables_dir).select("pair_id", "rank", "vaf_normal", "vaf_tumor_norm", "loh")


CLASSIFY_LOH_SQL = COHORT_CTES + "SELECT pair_id, rank, vaf_normal, vaf_tumor_norm, loh FROM analyzed_full"


def estimate_site_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumor-cell percentage per classified site, raw and rounded."""
    return _analyzed_full(spark, tables_dir).select("pair_id", "rank", "loh", "purity_raw", "purity_pct")


ESTIMATE_SITE_PURITY_SQL = COHORT_CTES + "SELECT pair_id, rank, loh, purity_raw, purity_pct FROM analyzed_full"


def expected_somatic_vaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Somatic frequency expected at each site's purity, with and without LOH."""
    return _analyzed_full(spark, tables_dir).select("pair_id", "rank", "purity_raw", "vaf_exp_loh", "vaf_exp_no_loh")


EXPECTED_SOMATIC_VAF_SQL = (
    COHORT_CTES + "SELECT pair_id, rank, purity_raw, vaf_exp_loh, vaf_exp_no_loh FROM analyzed_full"
)


def expected_germline_vaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Germline frequency implied by each site's class and unrounded purity."""
    sites = loh.expected_germline_vaf(_analyzed_full(spark, tables_dir))
    return sites.select("pair_id", "rank", "loh", "purity_raw", "vaf_expected")


EXPECTED_GERMLINE_VAF_SQL = (
    COHORT_CTES
    + """
SELECT pair_id, rank, loh, purity_raw,
       CASE WHEN loh = 'CIS' THEN (100 - purity_raw) / (200 - purity_raw)
            WHEN loh = 'TRANS' THEN 100 / (200 - purity_raw) END AS vaf_expected
FROM analyzed_full
"""
)


def germline_vaf_from_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Germline frequency per site from the pair's mean purity."""
    sites = loh.germline_vaf_from_mean(cohort(spark, tables_dir).analyzed)
    return sites.select("pair_id", "rank", "loh", "mean_purity", "vaf_expected")


GERMLINE_VAF_FROM_MEAN_SQL = (
    COHORT_CTES
    + """
SELECT a.pair_id, a.rank, a.loh, m.mean_purity,
       CASE WHEN a.loh = 'CIS' THEN (100 - m.mean_purity) / (200 - m.mean_purity)
            WHEN a.loh = 'TRANS' THEN 100 / (200 - m.mean_purity) END AS vaf_expected
FROM analyzed a LEFT JOIN (
  SELECT pair_id, CAST(sum(CAST(round(purity_pct * 100) AS BIGINT)) AS DOUBLE) / CAST(count(*) * 100 AS DOUBLE)
         AS mean_purity
  FROM analyzed WHERE loh IN ('CIS', 'TRANS') GROUP BY pair_id) m ON a.pair_id = m.pair_id
"""
)


def unpivot_expected_vaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both expected somatic frequencies of each site as (category, vaf) rows."""
    return summary.unpivot_expected_vaf(cohort(spark, tables_dir).analyzed)


UNPIVOT_EXPECTED_VAF_SQL = (
    COHORT_CTES
    + """
SELECT pair_id, rank, gene, 'LOH TRANS' AS category, vaf_exp_loh AS vaf FROM analyzed
WHERE vaf_exp_loh IS NOT NULL AND vaf_exp_no_loh IS NOT NULL
UNION ALL
SELECT pair_id, rank, gene, 'PAS DE LOH' AS category, vaf_exp_no_loh AS vaf FROM analyzed
WHERE vaf_exp_loh IS NOT NULL AND vaf_exp_no_loh IS NOT NULL
"""
)


def sort_genomic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyzed sites re-ranked in the display order: chromosome, then locus descending."""
    sites = cohort(spark, tables_dir).analyzed.drop("rank")
    return display.sort_genomic(sites).select(*ANALYZED_COLUMNS)


SORT_GENOMIC_SQL = (
    COHORT_CTES
    + """
SELECT pair_id, locus, gene, hgvs_c, vaf_normal, vaf_tumor_norm, loh, purity_pct, vaf_exp_loh, vaf_exp_no_loh,
       CAST(row_number() OVER (PARTITION BY pair_id ORDER BY chrom_num ASC NULLS LAST, locus DESC NULLS LAST,
         gene ASC NULLS LAST, hgvs_c ASC NULLS LAST, vaf_normal ASC NULLS LAST, vaf_tumor_norm ASC NULLS LAST,
         loh ASC NULLS LAST, purity_pct ASC NULLS LAST, vaf_exp_loh ASC NULLS LAST,
         vaf_exp_no_loh ASC NULLS LAST) AS BIGINT) AS rank
FROM analyzed_full
"""
)


def sort_genomic_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyzed sites in true genomic order: chromosomes 1..22, X, Y, then position."""
    sites = cohort(spark, tables_dir).analyzed.drop("rank")
    return display.sort_genomic_numeric(sites).select(*ANALYZED_COLUMNS)


SORT_GENOMIC_NUMERIC_SQL = (
    COHORT_CTES
    + """
SELECT pair_id, locus, gene, hgvs_c, vaf_normal, vaf_tumor_norm, loh, purity_pct, vaf_exp_loh, vaf_exp_no_loh,
       CAST(row_number() OVER (PARTITION BY pair_id ORDER BY
         CASE regexp_extract(locus, '^chr([^:]+):', 1) WHEN 'X' THEN 23 WHEN 'Y' THEN 24 ELSE chrom_num END
           ASC NULLS LAST,
         pos_num ASC NULLS LAST,
         gene ASC NULLS LAST, hgvs_c ASC NULLS LAST, vaf_normal ASC NULLS LAST, vaf_tumor_norm ASC NULLS LAST,
         loh ASC NULLS LAST, purity_pct ASC NULLS LAST, vaf_exp_loh ASC NULLS LAST,
         vaf_exp_no_loh ASC NULLS LAST) AS BIGINT) AS rank
FROM analyzed_full
"""
)


def page_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first display page (50 rows) of every pair's analyzed sites."""
    return display.page_variants(cohort(spark, tables_dir).analyzed, page=1)


PAGE_VARIANTS_SQL = COHORT_CTES + "SELECT * FROM analyzed WHERE rank > 0 AND rank <= 50"


def search_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites matching a case-insensitive search text; first page of matches per pair."""
    return display.search_variants(cohort(spark, tables_dir).analyzed, SEARCH_TEXT)


SEARCH_VARIANTS_SQL = (
    COHORT_CTES
    + """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY pair_id ORDER BY rank) AS BIGINT) AS page_rank
  FROM analyzed
  WHERE coalesce(contains(lower(locus), 'g.1'), false) OR coalesce(contains(lower(gene), 'g.1'), false)
     OR coalesce(contains(lower(hgvs_c), 'g.1'), false) OR coalesce(contains(lower(loh), 'g.1'), false))
WHERE page_rank <= 50
"""
)


def keep_informative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyzed sites classified CIS or TRANS."""
    return keep_informative_rows(cohort(spark, tables_dir).analyzed)


KEEP_INFORMATIVE_SQL = COHORT_CTES + "SELECT * FROM analyzed WHERE loh IN ('CIS', 'TRANS')"


def purity_above_100_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites whose unclamped purity exceeds 100 percent."""
    sites = cohort(spark, tables_dir).analyzed.filter(F.col("purity_pct") > 100)
    return sites.select("pair_id", "rank", "locus", "gene", "vaf_normal", "vaf_tumor_norm", "loh", "purity_pct")


PURITY_ABOVE_100_SITES_SQL = (
    COHORT_CTES
    + "SELECT pair_id, rank, locus, gene, vaf_normal, vaf_tumor_norm, loh, purity_pct FROM analyzed "
    "WHERE purity_pct > 100"
)


def unmatched_het_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heterozygous normal sites with no line at all in the tumor export."""
    paired = cohort(spark, tables_dir).paired.filter(~F.col("matched"))
    return paired.select(
        "pair_id",
        "locus",
        F.col("gene_normal").alias("gene"),
        F.col("hgvs_c_normal").alias("hgvs_c"),
        "vaf_normal",
    )


UNMATCHED_HET_SITES_SQL = (
    COHORT_CTES
    + "SELECT pair_id, locus, gene_normal AS gene, hgvs_c_normal AS hgvs_c, vaf_normal FROM paired WHERE NOT matched"
)
