"""The core analysis written once more as plain SQL (DuckDB dialect).

These statements are an independent second statement of what the Spark plans
compute. They read the input tables registered as views under their own names
(``sample_manifest``, ``variant_calls``, ``locus_exclusions``, ``gene_picks``,
``variant_picks``) and are used by the tests to check the Spark results row for row.

``COHORT_CTES`` is a ``WITH`` list ending in the cohort tables ``lines``, ``clean``,
``paired_all``, ``paired``, ``analyzed_full``, ``analyzed``, ``candidates``,
``candidates_rescued``, ``pairs`` and ``sample_purity``; each query appends its
final ``SELECT``.
"""

from __future__ import annotations

_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _clean(x: str) -> str:
    t = f"trim({x}, {_WS})"
    return (
        f"nullif(CASE WHEN length({t}) >= 2 AND starts_with({t}, '\"') AND ends_with({t}, '\"') "
        f"THEN substr({t}, 2, length({t}) - 2) ELSE {t} END, '')"
    )


def _vaf(x: str) -> str:
    head = f"trim(split_part({x}, '%', 1), {_WS})"
    return (
        f"(CASE WHEN regexp_full_match({head}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({head} AS DOUBLE) END / 100)"
    )


def _round2(x: str) -> str:
    lo = f"(floor(({x}) * 100) / 100)"
    hi = f"(ceil(({x}) * 100) / 100)"
    return (
        f"(CASE WHEN ({x}) IS NULL THEN NULL "
        f"WHEN ({x}) - {lo} < {hi} - ({x}) THEN {lo} "
        f"WHEN ({x}) - {lo} = {hi} - ({x}) THEN CASE WHEN floor(({x}) * 100) % 2 = 0 THEN {lo} ELSE {hi} END "
        f"ELSE {hi} END)"
    )


def _locus(x: str) -> str:
    return f"nullif(regexp_extract({x}, 'chr[XY0-9]+:g\\.[0-9]+'), '')"


def _chrom_num(x: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({x}, '^chr([0-9]+):', 1), '') AS INTEGER)"


def _pos_num(x: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({x}, ':g\\.([0-9]+)', 1), '') AS BIGINT)"


clean_sql = _clean
round2_sql = _round2
vaf_sql = _vaf
locus_sql = _locus
chrom_num_sql = _chrom_num
pos_num_sql = _pos_num

_REQUIRED = ["Gene", "Transcript", "Pos.", "Type", "Nuc Change", "Coverage", "AA Change", "c. HGVS", "p. HGVS"]
_KEPT = ["gene", "transcript", "pos_raw", "variant_type", "nuc_change", "coverage", "aa_change", "hgvs_c", "hgvs_p"]
_HEADER_OK = " AND ".join(f"list_contains(string_split(header_line, chr(9)), '{h}')" for h in _REQUIRED)
_CLEANED = ",\n    ".join(f"{_clean('c.' + k)} AS {k}" for k in _KEPT)

_ANALYZED_ORDER = (
    "chrom_num ASC NULLS LAST, locus DESC NULLS LAST, gene ASC NULLS LAST, hgvs_c ASC NULLS LAST, "
    "vaf_normal ASC NULLS LAST, vaf_tumor_norm ASC NULLS LAST, loh ASC NULLS LAST, purity_pct ASC NULLS LAST, "
    "vaf_exp_loh ASC NULLS LAST, vaf_exp_no_loh ASC NULLS LAST, vaf_tumor ASC NULLS LAST"
)
_CANDIDATE_ORDER = "locus ASC NULLS LAST, gene ASC NULLS LAST, hgvs_c ASC NULLS LAST, vaf_tumor ASC NULLS LAST"

COHORT_CTES = f"""
WITH
manifest_rows AS (SELECT DISTINCT * FROM sample_manifest),
used AS (
  SELECT pair_id, role, file_path, uploaded_at, header_line FROM (
    SELECT *, row_number() OVER (PARTITION BY pair_id, role
                                 ORDER BY uploaded_at DESC, file_path DESC, header_line DESC) AS rn
    FROM manifest_rows) WHERE rn = 1
),
valid_used AS (SELECT pair_id, role, file_path FROM used WHERE {_HEADER_OK}),
uniq_calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, line_no) AS rn FROM variant_calls) WHERE rn = 1
),
lines AS (
  SELECT u.pair_id, u.role, c.file_path, c.line_no,
    {_CLEANED}
  FROM uniq_calls c JOIN valid_used u ON c.file_path = u.file_path
),
clean AS (
  SELECT * FROM lines
  WHERE (gene IS NULL OR gene NOT IN ('CYP2D6', 'CYP1A2', 'CYP2C19', 'CYP3A4', 'CYP3A5', 'PMS2', 'SDHA'))
    AND (coverage IS NULL OR NOT contains(coverage, 'CNV'))
),
paired_all AS (
  SELECT n.pair_id, n.pos_raw,
         n.gene AS gene_normal, n.hgvs_c AS hgvs_c_normal, n.coverage AS coverage_normal,
         t.gene AS gene_tumor, t.hgvs_c AS hgvs_c_tumor, t.coverage AS coverage_tumor,
         t.pair_id IS NOT NULL AS matched,
         {_locus('n.pos_raw')} AS locus,
         {_vaf('n.coverage')} AS vaf_normal,
         {_vaf('t.coverage')} AS vaf_tumor
  FROM (SELECT * FROM clean WHERE role = 'normal') n
  LEFT JOIN (SELECT * FROM clean WHERE role = 'tumor') t
    ON n.pair_id = t.pair_id AND n.pos_raw IS NOT DISTINCT FROM t.pos_raw
),
paired_coords AS (
  SELECT *, {_chrom_num('locus')} AS chrom_num, {_pos_num('locus')} AS pos_num FROM paired_all
),
paired AS (SELECT * FROM paired_coords WHERE vaf_normal >= 0.45 AND vaf_normal <= 0.55),
site_norm AS (
  SELECT pair_id, locus, gene_normal AS gene, hgvs_c_normal AS hgvs_c, vaf_normal, vaf_tumor,
         chrom_num, pos_num, matched,
         {_round2('CASE WHEN vaf_normal > 0.4 AND vaf_normal < 0.6 THEN (vaf_tumor * 0.5) / vaf_normal ELSE vaf_tumor END')}
           AS vaf_tumor_norm
  FROM paired
),
site_class AS (
  SELECT *, CASE WHEN vaf_tumor_norm / vaf_normal >= 1.2 THEN 'TRANS'
                 WHEN vaf_tumor_norm / vaf_normal <= 0.8 THEN 'CIS' ELSE '' END AS loh
  FROM site_norm
),
site_purity AS (
  SELECT *, CASE WHEN loh = 'CIS' THEN (200 * vaf_tumor_norm - 100) / (vaf_tumor_norm - 1)
                 WHEN loh = 'TRANS' THEN (200 * vaf_tumor_norm - 100) / vaf_tumor_norm END AS purity_raw
  FROM site_class
),
site_expected AS (
  SELECT *, {_round2('purity_raw')} AS purity_pct,
         purity_raw / (purity_raw + 2 * (100 - purity_raw)) AS vaf_exp_loh,
         purity_raw / (purity_raw * 2 + (100 - purity_raw) * 2) AS vaf_exp_no_loh
  FROM site_purity
),
analyzed_full AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY pair_id ORDER BY {_ANALYZED_ORDER}) AS BIGINT) AS rank
  FROM site_expected
),
analyzed AS (
  SELECT pair_id, locus, gene, hgvs_c, vaf_normal, vaf_tumor_norm, loh, purity_pct,
         vaf_exp_loh, vaf_exp_no_loh, rank
  FROM analyzed_full
),
tumor_only AS (
  SELECT t.* FROM clean t
  WHERE t.role = 'tumor' AND NOT EXISTS (
    SELECT 1 FROM clean n
    WHERE n.role = 'normal' AND n.pair_id = t.pair_id AND n.pos_raw IS NOT DISTINCT FROM t.pos_raw)
),
tumor_only_rows AS (
  SELECT pair_id, {_locus('pos_raw')} AS locus, gene, hgvs_c, coalesce({_vaf('coverage')}, 0.0) AS vaf_tumor
  FROM tumor_only
),
rescued AS (
  SELECT pair_id, locus, gene_tumor AS gene, hgvs_c_tumor AS hgvs_c, vaf_tumor
  FROM paired_all WHERE vaf_normal < 0.1 AND vaf_tumor > 0.1
),
candidates AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY pair_id ORDER BY {_CANDIDATE_ORDER}) AS BIGINT) AS rank
  FROM (SELECT DISTINCT * FROM tumor_only_rows)
),
candidates_rescued AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY pair_id ORDER BY {_CANDIDATE_ORDER}) AS BIGINT) AS rank
  FROM (SELECT DISTINCT * FROM (SELECT * FROM tumor_only_rows UNION ALL SELECT * FROM rescued))
),
pairs AS (SELECT DISTINCT pair_id FROM sample_manifest),
sample_purity AS (
  SELECT p.pair_id,
         CAST(s.cents AS DOUBLE) / CAST(s.n_used * 100 AS DOUBLE) AS purity_pct,
         CAST(coalesce(s.n_used, 0) AS BIGINT) AS n_used
  FROM pairs p LEFT JOIN (
    SELECT pair_id, sum(CAST(round(purity_pct * 100) AS BIGINT)) AS cents, count(*) AS n_used
    FROM analyzed WHERE loh IN ('CIS', 'TRANS') GROUP BY pair_id) s ON p.pair_id = s.pair_id
)
"""
