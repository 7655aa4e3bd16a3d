"""Jobs that combine a pair's results, or compare genes and positions across the cohort.

Each takes a session and an input-tables folder and returns a DataFrame; the
``<JOB>_SQL`` constants state the same result in the DuckDB dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lohcohort.functions.stats import mean_of_hundredths
from lohcohort.jobs.base_sql import COHORT_CTES
from lohcohort.jobs.common import cohort, tables
from lohcohort.jobs.review import SELECTED_CTE
from lohcohort.jobs.summaries import EXPECTED_LONG_CTE, MEAN_OF_HUNDREDTHS, box_sql
from lohcohort.operators import expectation, genes, identity, intervals, replicates, review, summary


def list_all_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genes of all analyzed sites of each pair, classified or not, by first appearance."""
    return genes.list_all_genes(cohort(spark, tables_dir).analyzed)


LIST_ALL_GENES_SQL = COHORT_CTES + """
SELECT pair_id, gene, first_rank, CAST(row_number() OVER (PARTITION BY pair_id ORDER BY first_rank) AS BIGINT) AS gene_order
FROM (SELECT pair_id, gene, min(rank) AS first_rank FROM analyzed GROUP BY pair_id, gene)
"""


def gene_loh_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each gene loses an allele, as a share of the pairs measured there."""
    return genes.gene_loh_frequency(cohort(spark, tables_dir).analyzed)


GENE_LOH_FREQUENCY_SQL = COHORT_CTES + """
SELECT gene, count(DISTINCT pair_id) AS n_pairs,
       count(DISTINCT pair_id) FILTER (WHERE loh IN ('CIS', 'TRANS')) AS n_pairs_loh,
       count(DISTINCT pair_id) FILTER (WHERE loh IN ('CIS', 'TRANS')) / count(DISTINCT pair_id) AS loh_share
FROM analyzed WHERE gene IS NOT NULL AND vaf_tumor_norm IS NOT NULL GROUP BY gene
"""


def second_hit_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genes hit by a tumor-only variant and by allele loss in the same tumor."""
    c = cohort(spark, tables_dir)
    return genes.second_hit_genes(c.candidates, c.analyzed)


SECOND_HIT_GENES_SQL = COHORT_CTES + """
SELECT v.pair_id, v.gene, n_candidates, max_vaf_tumor, n_sites, n_loh_sites
FROM (SELECT pair_id, gene, count(*) AS n_candidates, max(vaf_tumor) AS max_vaf_tumor FROM candidates GROUP BY ALL) v
JOIN (SELECT pair_id, gene, count(*) AS n_sites, count(*) FILTER (WHERE loh IN ('CIS', 'TRANS')) AS n_loh_sites
      FROM analyzed GROUP BY ALL) s ON v.pair_id = s.pair_id AND v.gene = s.gene
WHERE n_loh_sites > 0
"""


def loh_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous stretches of allele loss along each chromosome of each pair."""
    return genes.loh_segments(cohort(spark, tables_dir).analyzed)


LOH_SEGMENTS_SQL = COHORT_CTES + """,
positions AS (
  SELECT pair_id, split_part(substr(locus, 4), ':', 1) AS chromosome, CAST(split_part(locus, ':g.', 2) AS BIGINT) AS position,
         bool_or(loh IN ('CIS', 'TRANS')) AS lost, sum(purity_pct) AS total, count(purity_pct) AS n
  FROM analyzed WHERE locus IS NOT NULL AND vaf_tumor_norm IS NOT NULL GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY pair_id, chromosome ORDER BY position)
            - row_number() OVER (PARTITION BY pair_id, chromosome, lost ORDER BY position) AS run
  FROM positions
)
SELECT pair_id, chromosome, min(position) AS start_pos, max(position) AS end_pos, count(*) AS n_positions, sum(total) / sum(n) AS mean_purity
FROM numbered WHERE lost GROUP BY pair_id, chromosome, run
"""


def panel_of_normals_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each tumor-only candidate's locus occurs in other patients' normal files."""
    c = cohort(spark, tables_dir)
    return genes.panel_of_normals_screen(c.candidates, c.measured_calls)


PANEL_OF_NORMALS_SCREEN_SQL = COHORT_CTES + """,
panel AS (SELECT DISTINCT pair_id, file_path, regexp_extract(pos_raw, 'chr[XY0-9]+:g\\.[0-9]+') AS locus FROM clean WHERE role = 'normal'),
others AS (
  SELECT p.pair_id, (SELECT count(DISTINCT file_path) FROM panel)
         - (SELECT count(DISTINCT file_path) FROM panel o WHERE o.pair_id = p.pair_id) AS n
  FROM pairs p
)
SELECT c.pair_id, c.rank, c.locus, c.gene, c.vaf_tumor, s.n_normals, s.n_normals / nullif(o.n, 0) AS normal_share
FROM candidates c JOIN others o ON o.pair_id = c.pair_id
LEFT JOIN (
  SELECT k.pair_id, k.locus, count(DISTINCT q.file_path) AS n_normals
  FROM (SELECT DISTINCT pair_id, locus FROM candidates WHERE locus IS NOT NULL) k
  LEFT JOIN panel q ON q.locus = k.locus
        AND q.file_path NOT IN (SELECT file_path FROM panel own WHERE own.pair_id = k.pair_id)
  GROUP BY ALL
) s ON s.pair_id = c.pair_id AND s.locus = c.locus
"""


def compare_sites_to_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every analyzed site's normalized frequency beside its pair's expected distributions."""
    analyzed = cohort(spark, tables_dir).analyzed
    compared = summary.compare_to_expected(analyzed, analyzed, vaf="vaf_tumor_norm", around_box=True)
    return compared.join(analyzed.select("pair_id", "rank", "loh"), ["pair_id", "rank"]).select(
        "pair_id", "rank", "locus", "loh", "vaf", "category", *summary.BOX_COLUMNS
    )


COMPARE_SITES_TO_EXPECTED_SQL = COHORT_CTES + f""",
{EXPECTED_LONG_CTE},
box AS {box_sql('expected_long', 'pair_id, category', 'vaf', 0, 1, around_box=True)}
SELECT a.pair_id, a.rank, a.locus, a.loh, a.vaf_tumor_norm AS vaf, c.category, coalesce(b.n_box, 0) AS n_box,
       b.lower_whisker, b.q25, b.median, b.q75, b.upper_whisker, b.n_outliers
FROM analyzed a CROSS JOIN (VALUES ('LOH TRANS'), ('PAS DE LOH')) c(category)
LEFT JOIN box b ON b.pair_id = a.pair_id AND b.category = c.category
"""


def reviewed_purity_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purity box statistics of the picked genes without excluded loci, with the purity that remains."""
    t = tables(spark, tables_dir)
    sites = review.select_genes(review.exclude_loci(cohort(spark, tables_dir).analyzed, t.exclusions), t.gene_picks)
    purity = sites.filter("purity_pct is not null").groupBy("pair_id").agg(mean_of_hundredths("purity_pct").alias("reviewed_purity"))
    return summary.purity_box_stats(sites).join(purity, "pair_id").select(
        "pair_id", "loh", "reviewed_purity", "n", "mean_pct", "sd_pct", *summary.BOX_COLUMNS
    )


REVIEWED_PURITY_BOX_STATS_SQL = COHORT_CTES + f""",{SELECTED_CTE},
vals AS (SELECT s.pair_id, s.loh, s.purity_pct FROM selected s
         WHERE s.purity_pct IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM locus_exclusions x WHERE x.pair_id = s.pair_id AND x.locus IS NOT DISTINCT FROM s.locus)),
purity AS (SELECT pair_id, {MEAN_OF_HUNDREDTHS} AS reviewed_purity FROM vals GROUP BY pair_id),
moments AS (SELECT pair_id, loh, count(*) AS n, {MEAN_OF_HUNDREDTHS} AS mean_pct, stddev_samp(purity_pct) AS sd_pct FROM vals GROUP BY ALL),
box AS {box_sql('vals', 'pair_id, loh', 'purity_pct', 0, 100, around_box=True)}
SELECT m.pair_id, m.loh, p.reviewed_purity, m.n, m.mean_pct, m.sd_pct, coalesce(b.n_box, 0) AS n_box,
       b.lower_whisker, b.q25, b.median, b.q75, b.upper_whisker, b.n_outliers
FROM moments m JOIN purity p ON p.pair_id = m.pair_id LEFT JOIN box b ON b.pair_id = m.pair_id AND b.loh = m.loh
"""


def pair_purity_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's purity with a 95% bootstrap interval."""
    c = cohort(spark, tables_dir)
    return intervals.purity_bootstrap(c.analyzed, c.pairs)


def sample_identity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tumor's similarity to its own normal, and the normal of the cohort that fits it best."""
    c = cohort(spark, tables_dir)
    return identity.sample_identity(c.measured_calls, c.pairs)


SAMPLE_IDENTITY_CHECK_SQL = COHORT_CTES + """,
loci AS (SELECT DISTINCT role, file_path, regexp_extract(pos_raw, 'chr[XY0-9]+:g\\.[0-9]+') AS locus FROM clean WHERE locus <> ''),
sizes AS (SELECT role, file_path, count(*) AS n FROM loci GROUP BY ALL),
files AS (SELECT DISTINCT pair_id, role, file_path FROM clean),
common AS (
  SELECT t.file_path AS tumor, n.file_path AS normal, count(*) AS shared
  FROM loci t JOIN loci n ON t.locus = n.locus AND t.role = 'tumor' AND n.role = 'normal' GROUP BY ALL
),
compared AS (
  SELECT u.pair_id, s.file_path AS normal, coalesce(c.shared, 0) / (t.n + s.n - coalesce(c.shared, 0)) AS similarity, o.file_path IS NOT NULL AS is_own
  FROM files u JOIN sizes t ON t.role = 'tumor' AND t.file_path = u.file_path
  JOIN sizes s ON s.role = 'normal'
  LEFT JOIN common c ON c.tumor = u.file_path AND c.normal = s.file_path
  LEFT JOIN files o ON o.role = 'normal' AND o.pair_id = u.pair_id AND o.file_path = s.file_path
  WHERE u.role = 'tumor'
),
best AS (
  SELECT * FROM compared WHERE similarity >= 0.5
  QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY similarity DESC, is_own DESC, normal) = 1
)
SELECT p.pair_id, o.similarity AS own_similarity, b.normal AS best_normal_file, b.similarity AS best_similarity, b.is_own
FROM pairs p LEFT JOIN compared o ON o.pair_id = p.pair_id AND o.is_own LEFT JOIN best b ON b.pair_id = p.pair_id
"""


def pair_purity_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purity that fits all of a pair's sites best, also for very dilute tumors."""
    c = cohort(spark, tables_dir)
    return expectation.purity_fit(c.analyzed, c.pairs)


PAIR_PURITY_FIT_SQL = COHORT_CTES + """,
misfits AS (
  SELECT pair_id, p, count(*) AS n_sites,
         sum(least(abs(vaf_tumor_norm - (100 - p) / (200 - p)), abs(vaf_tumor_norm - 100 / (200 - p)), abs(vaf_tumor_norm - 0.5)) ** 2) AS misfit
  FROM analyzed CROSS JOIN (SELECT CAST(range AS DOUBLE) AS p FROM range(101)) WHERE vaf_tumor_norm IS NOT NULL GROUP BY ALL
),
best AS (SELECT *, min(misfit) OVER (PARTITION BY pair_id) AS least FROM misfits),
fitted AS (SELECT pair_id, min(p) AS p, arg_min(misfit, p) AS misfit, any_value(n_sites) AS n_sites FROM best WHERE misfit <= least + 1e-9 GROUP BY pair_id)
SELECT q.pair_id, CAST(f.p AS INTEGER) AS fit_pct, sqrt(f.misfit / f.n_sites) AS rms, coalesce(f.n_sites, 0) AS n_sites
FROM pairs q LEFT JOIN fitted f ON f.pair_id = q.pair_id
"""


def variant_expected_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every variant among its pair's expected frequencies with and without loss."""
    c = cohort(spark, tables_dir)
    return expectation.expected_rank(c.candidates, c.analyzed)


VARIANT_EXPECTED_RANK_SQL = COHORT_CTES + f""",
{EXPECTED_LONG_CTE},
variants AS (
  SELECT pair_id, 'candidates' AS source, rank, locus, vaf_tumor AS vaf FROM candidates
  UNION ALL SELECT pair_id, 'analyzed', rank, locus, vaf_tumor_norm FROM analyzed
),
counted AS (
  SELECT v.pair_id, v.source, v.rank, c.category, v.locus, v.vaf, count(e.vaf) AS n_values,
         count(e.vaf) FILTER (WHERE e.vaf < v.vaf - 1e-9) AS n_below, count(e.vaf) FILTER (WHERE abs(e.vaf - v.vaf) <= 1e-9) AS n_equal
  FROM variants v CROSS JOIN (VALUES ('LOH TRANS'), ('PAS DE LOH')) c(category)
  LEFT JOIN expected_long e ON e.pair_id = v.pair_id AND e.category = c.category AND e.vaf BETWEEN 0 AND 1
  GROUP BY ALL
)
SELECT pair_id, source, rank, category, locus, vaf, n_values, CASE WHEN vaf IS NOT NULL THEN n_below END AS n_below,
       CASE WHEN vaf IS NOT NULL THEN n_equal END AS n_equal,
       CASE WHEN vaf IS NOT NULL AND n_values > 0 THEN (n_below + n_equal / 2) / n_values END AS share_below
FROM counted
"""


def cohort_loss_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tumors of the cohort have lost an allele along each chromosome."""
    return genes.cohort_loss_map(cohort(spark, tables_dir).analyzed)


COHORT_LOSS_MAP_SQL = f"""
WITH segments AS ({LOH_SEGMENTS_SQL}),
sites AS ({COHORT_CTES} SELECT pair_id, split_part(substr(locus, 4), ':', 1) AS chromosome, CAST(split_part(locus, ':g.', 2) AS BIGINT) AS position
          FROM analyzed WHERE locus IS NOT NULL AND vaf_tumor_norm IS NOT NULL),
measured AS (SELECT pair_id, chromosome, min(position) AS start_pos, max(position) AS end_pos FROM sites GROUP BY ALL),
stretches AS (SELECT chromosome, start_pos, end_pos FROM measured UNION ALL SELECT chromosome, start_pos, end_pos FROM segments),
starts AS (SELECT chromosome, start_pos AS place FROM stretches UNION SELECT chromosome, end_pos + 1 FROM stretches),
pieces AS (SELECT chromosome, place, lead(place) OVER (PARTITION BY chromosome ORDER BY place) - 1 AS until FROM starts),
seen AS (SELECT p.chromosome, p.place, p.until, count(*) AS n FROM pieces p JOIN measured m
         ON m.chromosome = p.chromosome AND p.place BETWEEN m.start_pos AND m.end_pos GROUP BY ALL),
lost AS (SELECT p.chromosome, p.place, count(*) AS n FROM pieces p JOIN segments s
         ON s.chromosome = p.chromosome AND p.place BETWEEN s.start_pos AND s.end_pos GROUP BY ALL),
counts AS (SELECT s.chromosome, s.place, s.until, s.n AS n_pairs, coalesce(l.n, 0) AS n_pairs_loh
           FROM seen s LEFT JOIN lost l ON l.chromosome = s.chromosome AND l.place = s.place),
marked AS (SELECT *, coalesce(lag(until) OVER w = place - 1 AND lag(n_pairs) OVER w = n_pairs AND lag(n_pairs_loh) OVER w = n_pairs_loh, false) AS goes_on
           FROM counts WINDOW w AS (PARTITION BY chromosome ORDER BY place)),
runs AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY chromosome ORDER BY place) AS run FROM marked)
SELECT chromosome, min(place) AS start_pos, max(until) AS end_pos, n_pairs, n_pairs_loh, n_pairs_loh / n_pairs AS loh_share
FROM runs GROUP BY chromosome, run, n_pairs, n_pairs_loh
"""


def replicate_concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the results of two tumors measured against the same normal agree."""
    c = cohort(spark, tables_dir)
    return replicates.replicate_concordance(c.manifest, c.analyzed, c.candidates, c.sample_purity)


REPLICATE_CONCORDANCE_SQL = COHORT_CTES + """,
normals AS (SELECT pair_id, file_path FROM valid_used WHERE role = 'normal'),
twos AS (SELECT a.pair_id AS pair_a, b.pair_id AS pair_b FROM normals a JOIN normals b ON a.file_path = b.file_path AND a.pair_id < b.pair_id),
measured AS (SELECT pair_id, locus, bool_or(loh IN ('CIS', 'TRANS')) AS lost FROM analyzed
             WHERE locus IS NOT NULL AND vaf_tumor_norm IS NOT NULL GROUP BY ALL),
listed AS (SELECT DISTINCT pair_id, locus FROM candidates WHERE locus IS NOT NULL)
SELECT pair_a, pair_b,
  (SELECT count(*) FROM measured a JOIN measured b ON a.locus = b.locus WHERE a.pair_id = pair_a AND b.pair_id = pair_b) AS n_loci,
  (SELECT count(*) FROM measured a JOIN measured b ON a.locus = b.locus WHERE a.pair_id = pair_a AND b.pair_id = pair_b AND a.lost) AS n_loss_a,
  (SELECT count(*) FROM measured a JOIN measured b ON a.locus = b.locus WHERE a.pair_id = pair_a AND b.pair_id = pair_b AND b.lost) AS n_loss_b,
  (SELECT count(*) FROM measured a JOIN measured b ON a.locus = b.locus WHERE a.pair_id = pair_a AND b.pair_id = pair_b AND a.lost AND b.lost) AS n_loss_both,
  (SELECT count(*) FROM listed WHERE pair_id = pair_a) AS n_candidates_a,
  (SELECT count(*) FROM listed WHERE pair_id = pair_b) AS n_candidates_b,
  (SELECT count(*) FROM listed a JOIN listed b ON a.locus = b.locus WHERE a.pair_id = pair_a AND b.pair_id = pair_b) AS n_candidates_both,
  (SELECT purity_pct FROM sample_purity WHERE pair_id = pair_a) AS purity_a,
  (SELECT purity_pct FROM sample_purity WHERE pair_id = pair_b) AS purity_b
FROM twos
"""


def copy_gain_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's purity with and without sites in genes whose copies the tumor gained."""
    c = cohort(spark, tables_dir)
    return genes.copy_gain_effect(c.lines, c.analyzed, c.sample_purity)


COPY_GAIN_EFFECT_SQL = COHORT_CTES + f""",
gained AS (SELECT DISTINCT pair_id, gene FROM lines
           WHERE role = 'tumor' AND gene IS NOT NULL AND contains(coverage, 'CNV') AND TRY_CAST(split_part(coverage, '%', 1) AS DOUBLE) > 100),
marked AS (SELECT a.*, g.gene IS NOT NULL AS is_gained FROM analyzed a LEFT JOIN gained g ON g.pair_id = a.pair_id AND g.gene = a.gene),
after AS (SELECT pair_id, {MEAN_OF_HUNDREDTHS} AS purity_after FROM marked WHERE loh IN ('CIS', 'TRANS') AND NOT is_gained GROUP BY pair_id)
SELECT s.pair_id, (SELECT count(*) FROM gained g WHERE g.pair_id = s.pair_id) AS n_gained_genes,
       (SELECT count(*) FROM marked m WHERE m.pair_id = s.pair_id AND is_gained) AS n_removed, s.purity_pct AS purity_before, a.purity_after
FROM sample_purity s LEFT JOIN after a ON a.pair_id = s.pair_id
"""
