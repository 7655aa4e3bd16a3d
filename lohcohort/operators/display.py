"""Display orders and paging of result tables, as rank columns and range filters.

Every order is a window partitioned by ``pair_id``; paging and search are filters
on the rank, so one job serves the page of every pair at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lohcohort.functions.exprs import chrom_num_of, chromosome_order, pos_num_of
from lohcohort.functions.ordering import asc_last, rank_within
from lohcohort.plans.pipelines import ANALYZED_TIE_BREAK, candidate_order, genomic_order

PAGE_SIZE = 50
SEARCH_COLUMNS = ("locus", "gene", "hgvs_c", "loh")


def _tie_break(df: DataFrame) -> list[str]:
    return [c for c in ANALYZED_TIE_BREAK if c in df.columns]


def sort_genomic(sites: DataFrame) -> DataFrame:
    """Rank sites by chromosome number, then locus text descending (X, Y, null last)."""
    base = sites.drop("rank")
    if "chrom_num" not in base.columns:
        base = base.withColumn("chrom_num", chrom_num_of("locus"))
    order = [F.col("chrom_num").asc_nulls_last(), F.col("locus").desc_nulls_last(), *asc_last(*_tie_break(base))]
    return rank_within(base, order)


def sort_genomic_numeric(sites: DataFrame) -> DataFrame:
    """Rank sites by chromosome 1..22, X, Y, null, then base position as a number."""
    base = sites.drop("rank").withColumns({"_chrom": chromosome_order("locus"), "_pos": pos_num_of("locus")})
    order = [F.col("_chrom").asc_nulls_last(), F.col("_pos").asc_nulls_last(), *asc_last(*_tie_break(base))]
    return rank_within(base, order).drop("_chrom", "_pos")


def sort_by_locus(candidates: DataFrame) -> DataFrame:
    """Rank candidates by locus text ascending in byte order (chr10: before chr1:)."""
    return rank_within(candidates.drop("rank"), candidate_order())


def page_variants(
    sites: DataFrame,
    page: int = 1,
    size: int = PAGE_SIZE,
    order_by: list | None = None,
    search: str | None = None,
) -> DataFrame:
    """Rows of display page ``page`` of every pair.

    By default pages follow the existing ``rank``. ``search`` keeps rows containing
    the text (any case) first; ``order_by`` re-sorts each pair (ties by rank) and the
    page follows that order, given in a ``page_rank`` column.
    """
    if search is None and order_by is None:
        first, last = (page - 1) * size, page * size
        return sites.filter((F.col("rank") > first) & (F.col("rank") <= last))
    rows = sites if search is None else sites.filter(_matches(search))
    order = [*(order_by or []), F.col("rank").asc()]
    ranked = rank_within(rows, order, name="page_rank")
    first, last = (page - 1) * size, page * size
    return ranked.filter((F.col("page_rank") > first) & (F.col("page_rank") <= last))


def _matches(search: str):
    needle = F.lit(search.lower())
    hit = None
    for name in SEARCH_COLUMNS:
        found = F.coalesce(F.lower(F.col(name)).contains(needle), F.lit(False))
        hit = found if hit is None else hit | found
    return hit


def search_variants(sites: DataFrame, search: str, size: int = PAGE_SIZE) -> DataFrame:
    """Rows containing ``search`` (any case) in a text column; first page of matches per pair."""
    return page_variants(sites, page=1, size=size, search=search)
