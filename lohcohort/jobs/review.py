"""Jobs applying reviewer actions: gene picks, exclusions, variant picks, curation.

Each takes a session and an input-tables folder and returns a DataFrame; the
``<JOB>_SQL`` constants state the same result in the DuckDB dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lohcohort.jobs.base_sql import COHORT_CTES, clean_sql, locus_sql, vaf_sql
from lohcohort.jobs.common import cohort, results_folder, tables
from lohcohort.jobs.summaries import MEAN_OF_HUNDREDTHS
from lohcohort.operators import curation, review, verdict_model
from lohcohort.session import materialize, work_folder, write_table
from lohcohort.sources.exclusion_store import ExclusionStore
from lohcohort.jobs.common import CODE_DIGEST, dataset_tag

SELECTED_CTE = """
picks AS (SELECT DISTINCT pair_id, gene FROM gene_picks),
restricted AS (SELECT pair_id FROM picks GROUP BY pair_id HAVING NOT bool_or(gene = '(all)')),
selected AS (
  SELECT a.* FROM analyzed a WHERE a.pair_id NOT IN (SELECT pair_id FROM restricted)
  UNION ALL
  SELECT a.* FROM analyzed a
  WHERE a.pair_id IN (SELECT pair_id FROM restricted)
    AND EXISTS (SELECT 1 FROM picks p WHERE p.pair_id = a.pair_id AND p.gene = a.gene)
)"""

_REMAINING = """
removed AS (
  SELECT a.* FROM analyzed a
  WHERE EXISTS (SELECT 1 FROM locus_exclusions x
                WHERE x.pair_id = a.pair_id AND x.locus IS NOT DISTINCT FROM a.locus)
),
remaining AS (
  SELECT a.* FROM analyzed a
  WHERE NOT EXISTS (SELECT 1 FROM locus_exclusions x
                    WHERE x.pair_id = a.pair_id AND x.locus IS NOT DISTINCT FROM a.locus)
),
curated AS (
  SELECT p.pair_id, r.purity_pct, CAST(coalesce(r.n_informative, 0) AS BIGINT) AS n_informative,
         CAST(coalesce(d.n_removed, 0) AS BIGINT) AS n_removed
  FROM pairs p
  LEFT JOIN (SELECT pair_id,
                    CAST(sum(CAST(round(purity_pct * 100) AS BIGINT)) AS DOUBLE) / CAST(count(*) * 100 AS DOUBLE)
                      AS purity_pct,
                    count(*) AS n_informative
             FROM remaining WHERE loh IN ('CIS', 'TRANS') GROUP BY pair_id) r ON p.pair_id = r.pair_id
  LEFT JOIN (SELECT pair_id, count(*) AS n_removed FROM removed GROUP BY pair_id) d ON p.pair_id = d.pair_id
)"""


def select_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyzed sites restricted to each pair's picked genes."""
    c = cohort(spark, tables_dir)
    return review.select_genes(c.analyzed, tables(spark, tables_dir).gene_picks)


SELECT_GENES_SQL = COHORT_CTES + "," + SELECTED_CTE + "\nSELECT * FROM selected"


def gene_filtered_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's purity from its picked genes only."""
    c = cohort(spark, tables_dir)
    selected = review.select_genes(c.analyzed, tables(spark, tables_dir).gene_picks)
    return review.purity_of(selected, c.pairs, "n_used")


GENE_FILTERED_PURITY_SQL = (
    COHORT_CTES
    + ","
    + SELECTED_CTE
    + """
SELECT p.pair_id, s.purity_pct, CAST(coalesce(s.n_used, 0) AS BIGINT) AS n_used
FROM pairs p LEFT JOIN (
  SELECT pair_id, CAST(sum(CAST(round(purity_pct * 100) AS BIGINT)) AS DOUBLE) / CAST(count(*) * 100 AS DOUBLE)
           AS purity_pct, count(*) AS n_used
  FROM selected WHERE loh IN ('CIS', 'TRANS') GROUP BY pair_id) s ON p.pair_id = s.pair_id
"""
)


def exclude_loci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyzed sites without the loci reviewers rejected for their pair."""
    c = cohort(spark, tables_dir)
    return review.exclude_loci(c.analyzed, tables(spark, tables_dir).exclusions)


EXCLUDE_LOCI_SQL = COHORT_CTES + "," + _REMAINING + "\nSELECT * FROM remaining"


def curated_sample_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purity per pair after all exclusions; writes the curated sites as a table."""
    c = cohort(spark, tables_dir)
    exclusions = tables(spark, tables_dir).exclusions
    folder = results_folder(spark, tables_dir, "curated")
    remaining = write_table(review.exclude_loci(c.analyzed, exclusions), f"{folder}/analyzed")
    removed = c.analyzed.join(remaining.select("pair_id", "rank"), ["pair_id", "rank"], "left_anti")
    purity = review.purity_of(remaining, c.pairs, "n_informative")
    counts = removed.groupBy("pair_id").count().withColumnRenamed("count", "n_removed")
    joined = purity.join(counts, "pair_id", "left").fillna(0, ["n_removed"])
    return joined.select("pair_id", "purity_pct", "n_informative", joined["n_removed"].cast("long"))


CURATED_SAMPLE_PURITY_SQL = COHORT_CTES + "," + _REMAINING + "\nSELECT * FROM curated"


def curation_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purity before and after exclusions, per pair, with the change."""
    c = cohort(spark, tables_dir)
    after = review.curated_purity(c.analyzed, tables(spark, tables_dir).exclusions, c.pairs)
    return review.curation_effect(c.sample_purity, after)


CURATION_EFFECT_SQL = (
    COHORT_CTES
    + ","
    + _REMAINING
    + """
SELECT s.pair_id, s.purity_pct AS purity_before, c.purity_pct AS purity_after,
       c.purity_pct - s.purity_pct AS delta, c.n_removed
FROM sample_purity s JOIN curated c ON s.pair_id = c.pair_id
"""
)


def purity_by_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exclusion that removed sites, with its pair's purity before and after it."""
    return review.purity_by_exclusion(cohort(spark, tables_dir).analyzed, tables(spark, tables_dir).exclusions)


PURITY_BY_EXCLUSION_SQL = COHORT_CTES + f""",
entries AS (SELECT DISTINCT ON (entry_id) * FROM locus_exclusions),
removing AS (
  SELECT e.*, (SELECT count(*) FROM analyzed a WHERE a.pair_id = e.pair_id AND a.locus IS NOT DISTINCT FROM e.locus) AS n_removed
  FROM entries e QUALIFY row_number() OVER (PARTITION BY pair_id, locus ORDER BY excluded_at, entry_id) = 1
),
steps AS (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY excluded_at, entry_id) AS step FROM removing WHERE n_removed > 0),
sites AS (SELECT a.pair_id, a.purity_pct, s.step AS gone_at FROM analyzed a
          LEFT JOIN steps s ON s.pair_id = a.pair_id AND s.locus IS NOT DISTINCT FROM a.locus WHERE a.loh IN ('CIS', 'TRANS')),
later AS (SELECT s.entry_id, {MEAN_OF_HUNDREDTHS} AS purity_after, count(*) AS n FROM steps s JOIN sites t
          ON t.pair_id = s.pair_id AND (t.gone_at IS NULL OR t.gone_at > s.step) GROUP BY ALL),
earlier AS (SELECT s.entry_id, {MEAN_OF_HUNDREDTHS} AS purity_before FROM steps s JOIN sites t
            ON t.pair_id = s.pair_id AND (t.gone_at IS NULL OR t.gone_at >= s.step) GROUP BY ALL)
SELECT s.entry_id, s.pair_id, s.step, s.locus, timezone('UTC', s.excluded_at) AS excluded_at, s.n_removed,
       e.purity_before, l.purity_after, coalesce(l.n, 0) AS n_informative
FROM steps s LEFT JOIN later l ON l.entry_id = s.entry_id LEFT JOIN earlier e ON e.entry_id = s.entry_id
"""


def candidate_review_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tumor-only candidate with the evidence a reviewer needs to triage it."""
    c = cohort(spark, tables_dir)
    return review.candidate_sheet(c.candidates, c.analyzed, c.measured_calls, c.calls, c.sample_purity)


CANDIDATE_REVIEW_SHEET_SQL = COHORT_CTES + f""",
stated AS (SELECT file_path, line_no, {clean_sql('gnomad_af')} AS af, {clean_sql('mutdb_class')} AS known FROM uniq_calls),
notes AS (
  SELECT t.pair_id, {locus_sql('t.pos_raw')} AS locus, t.gene, t.hgvs_c, coalesce({vaf_sql('t.coverage')}, 0.0) AS vaf_tumor,
         max(CASE WHEN regexp_full_match(s.af, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s.af AS DOUBLE) END) AS gnomad_af,
         list_sort(coalesce(list(DISTINCT s.known) FILTER (WHERE s.known IS NOT NULL), [])) AS mutdb_classes
  FROM tumor_only t JOIN stated s ON s.file_path = t.file_path AND s.line_no = t.line_no GROUP BY ALL
),
panel AS (SELECT DISTINCT pair_id, file_path, {locus_sql('pos_raw')} AS locus FROM clean WHERE role = 'normal'),
seen AS (
  SELECT k.pair_id, k.locus, count(DISTINCT q.file_path) AS n_normals
  FROM (SELECT DISTINCT pair_id, locus FROM candidates WHERE locus IS NOT NULL) k
  LEFT JOIN panel q ON q.locus = k.locus AND q.file_path NOT IN (SELECT file_path FROM panel own WHERE own.pair_id = k.pair_id)
  GROUP BY ALL
),
at_locus AS (SELECT locus, count(DISTINCT pair_id) AS n_pairs FROM candidates WHERE locus IS NOT NULL GROUP BY locus),
in_gene AS (SELECT pair_id, gene, count(*) AS n_sites, count(*) FILTER (WHERE loh IN ('CIS', 'TRANS')) AS n_loh_sites FROM analyzed GROUP BY ALL)
SELECT c.pair_id, c.rank, c.locus, c.gene, c.hgvs_c, c.vaf_tumor, n.gnomad_af, n.mutdb_classes, s.n_normals, l.n_pairs,
       coalesce(g.n_sites, 0) AS n_sites, coalesce(g.n_loh_sites, 0) AS n_loh_sites,
       p.purity_pct / (p.purity_pct + 2 * (100 - p.purity_pct)) AS vaf_exp_loh, p.purity_pct / 200 AS vaf_exp_no_loh
FROM candidates c
LEFT JOIN notes n ON n.pair_id = c.pair_id AND n.locus IS NOT DISTINCT FROM c.locus AND n.gene IS NOT DISTINCT FROM c.gene
     AND n.hgvs_c IS NOT DISTINCT FROM c.hgvs_c AND n.vaf_tumor = c.vaf_tumor
LEFT JOIN seen s ON s.pair_id = c.pair_id AND s.locus = c.locus
LEFT JOIN at_locus l ON l.locus = c.locus
LEFT JOIN in_gene g ON g.pair_id = c.pair_id AND g.gene = c.gene
LEFT JOIN sample_purity p ON p.pair_id = c.pair_id
"""


def append_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every exclusion entry into the stored set; entries already stored are ignored."""
    store = ExclusionStore(spark, work_folder(spark, "exclusions", dataset_tag(tables_dir), CODE_DIGEST))
    return store.append(tables(spark, tables_dir).exclusions, batch_id="all")


APPEND_EXCLUSIONS_SQL = """
SELECT pair_id, locus, timezone('UTC', min(excluded_at)) AS first_excluded_at,
       timezone('UTC', max(excluded_at)) AS last_excluded_at,
       CAST(count(DISTINCT entry_id) AS BIGINT) AS n_entries, list_sort(list(DISTINCT reviewer)) AS reviewers
FROM (SELECT DISTINCT ON (entry_id) * FROM locus_exclusions)
GROUP BY pair_id, locus
"""


def candidate_expected_vaf_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reviewer-picked variant beside its pair's expected frequencies."""
    c = cohort(spark, tables_dir)
    t = tables(spark, tables_dir)
    return review.review_picks(t.variant_picks, c.candidates, c.analyzed, t.gene_picks)


def iterative_outlier_curation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatedly drop site purities beyond the whiskers, then re-estimate purity."""
    c = cohort(spark, tables_dir)
    return curation.iterative_outlier_curation(c.analyzed, c.pairs)


def loh_verdict_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted LOH calls for reviewer picks, learned from the decided ones."""
    c = cohort(spark, tables_dir)
    features = verdict_model.pick_features(
        tables(spark, tables_dir).variant_picks, c.candidates, c.analyzed, c.sample_purity
    )
    features = materialize(features, "verdict_features")
    model = verdict_model.fit_verdict_model(features)
    return verdict_model.predict_verdicts(features, model)
