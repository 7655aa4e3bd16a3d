"""Column expressions evaluated on small hand-made values, odd ones included.

All positions, coverages and field texts below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lohcohort.functions.exprs import (
    chrom_num_of,
    chromosome_order,
    clean_field,
    locus_of,
    pos_num_of,
    round2,
    shortest_decimal,
    vaf_from_coverage,
)


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "x, expected",
    [
        (0.625, 0.62),  # the tie goes to the even hundredth, as the double lies below 0.625
        (0.075, 0.07),
        (1.115, 1.11),
        (0.5, 0.5),
        (66.666666, 66.67),
        (109.90990990990991, 109.91),
        (0.0, 0.0),
        (None, None),
    ],
)
def test_round2(spark, x, expected):
    assert one(spark, round2, x, "x double") == expected


def test_round2_differs_from_half_up(spark):
    # 0.52 normal and 0.65 tumor give 0.625 after rescaling: round2 keeps 0.62.
    rescaled = (0.65 * 0.5) / 0.52
    assert one(spark, round2, rescaled, "x double") == 0.62
    assert one(spark, lambda c: F.round(c, 2), rescaled, "x double") == 0.63


@pytest.mark.parametrize(
    "text, expected",
    [
        ("48% (960)   [47% (470) / 49% (490)]", 0.48),
        ("4.5% (90)   [4% (40) / 5% (50)]", 0.045),
        ("0% (0)   [0% (0) / 0% (0)]", 0.0),
        ("130% (CNV)", 1.3),
        ("NA", None),
        ("NaN% (3)", None),
        ("Infinity%", None),
        (None, None),
        ("", None),
        ("1e1% (5)", 0.1),
        ("  52 % (8)", 0.52),
    ],
)
def test_vaf_from_coverage(spark, text, expected):
    got = one(spark, vaf_from_coverage, text)
    assert got == pytest.approx(expected) if expected is not None else got is None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("  GENE1 ", "GENE1"),
        ('"KV1 (DBK), vx2 (DBQ)"', "KV1 (DBK), vx2 (DBQ)"),
        ('""', None),
        ('"', '"'),
        ("\t \t", None),
        ("NA", "NA"),
        ('"a"b"', 'a"b'),
        ("Éte  ", "Éte"),
    ],
)
def test_clean_field(spark, text, expected):
    assert one(spark, clean_field, text) == expected


@pytest.mark.parametrize(
    "pos_raw, locus, chrom, pos",
    [
        ("10 (20)   [chr2:g.1000 (hg19)]", "chr2:g.1000", 2, 1000),
        ("7 (30) / 1bp   [chr2:g.3008_3009 / 3000_3001 (hg19)]", "chr2:g.3008", 2, 3008),
        ("-20..+20 / 90bp   [chr13:g.4000_4089 (hg19)]", "chr13:g.4000", 13, 4000),
        ("11 (11)   [chrX:g.5000 (hg19)]", "chrX:g.5000", None, 5000),
        ("-21   [chrM:g.70825741 (hg19)]", None, None, None),
        (None, None, None, None),
    ],
)
def test_locus_and_coordinates(spark, pos_raw, locus, chrom, pos):
    df = spark.createDataFrame([(pos_raw,)], "p string").select(locus_of("p").alias("locus"))
    row = df.select("locus", chrom_num_of("locus").alias("c"), pos_num_of("locus").alias("n")).first()
    assert (row["locus"], row["c"], row["n"]) == (locus, chrom, pos)


def test_chromosome_order(spark):
    loci = ["chr1:g.5", "chr22:g.1", "chrX:g.1", "chrY:g.2", None]
    df = spark.createDataFrame([(x,) for x in loci], "l string")
    got = [r[0] for r in df.select(chromosome_order("l")).collect()]
    assert got == [1, 22, 23, 24, None]


@pytest.mark.parametrize("x, text", [(68.0, "68"), (45.8, "45.8"), (45.84, "45.84"), (8.0, "8"), (0.625, "0.62")])
def test_shortest_decimal(spark, x, text):
    assert one(spark, shortest_decimal, x, "x double") == text
