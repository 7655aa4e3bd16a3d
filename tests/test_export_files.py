"""Reading raw tab-separated export files and running the analysis on them."""

from __future__ import annotations

import csv
import io
import os
import tempfile
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lohcohort.plans.pipelines import Cohort
from lohcohort.jobs import core
from lohcohort.operators.exports import EXPORT_FIELDS
from lohcohort.sources.export_files import parse_exports, read_export_files, read_export_headers
from tests import edge_pair


def write_export(path: str, header: list[str], rows: list[dict]) -> None:
    with open(path, "w", encoding="utf-8") as out:
        out.write("\t".join(header) + "\n")
        for row in rows:
            out.write("\t".join(row.get(h, "") for h in header) + "\n")


@pytest.fixture(scope="module")
def exports(spark):
    # Made-up exports in a folder whose name has a space, with padded and quoted fields.
    folder = os.path.join(tempfile.mkdtemp(prefix="lohcohort-exports-"), "run 7")
    os.makedirs(folder)
    header = edge_pair.HEADER.split("\t")
    normal = os.path.join(folder, "normal.txt")
    tumor = os.path.join(folder, "tumor.txt")
    write_export(
        normal,
        header,
        [
            {"Gene": " G1 ", "Pos.": "1   [chr1:g.100 (hg19)]", "Coverage": "50% (100)", "c. HGVS": "c.1A>G",
             "web Ref.": '"KV1 (DBK), vx2 (DBQ)"'},
            {"Gene": "G1", "Pos.": "1   [chr1:g.20 (hg19)]", "Coverage": "50% (100)", "c. HGVS": "c.2A>G"},
        ],
    )
    # The tumor export has its columns in another order.
    write_export(
        tumor,
        list(reversed(header)),
        [
            {"Gene": "G1", "Pos.": "1   [chr1:g.100 (hg19)]", "Coverage": "25% (100)", "c. HGVS": "c.1A>G"},
            {"Gene": "G1", "Pos.": "1   [chr1:g.20 (hg19)]", "Coverage": "75% (100)", "c. HGVS": "c.2A>G"},
            {"Gene": "G9", "Pos.": "1   [chr9:g.9 (hg19)]", "Coverage": "30% (100)", "c. HGVS": "c.9A>G"},
        ],
    )
    return normal, tumor


def test_lines_follow_the_file(spark, exports):
    normal, tumor = exports
    lines = read_export_files(spark, [normal, tumor]).orderBy("file_path", "line_no").collect()
    assert [(r["file_path"], r["line_no"]) for r in lines] == [(normal, 1), (normal, 2), (tumor, 1), (tumor, 2),
                                                               (tumor, 3)]
    assert lines[0]["gene"] == " G1 " and lines[0]["web_ref"] == '"KV1 (DBK), vx2 (DBQ)"'
    assert lines[4]["coverage"] == "30% (100)" and lines[4]["annotation"] is None


def test_analysis_from_export_files(spark, exports):
    normal, tumor = exports
    headers = read_export_headers(spark, [normal, tumor])
    roles = spark.createDataFrame(
        [("P1", "normal", normal, datetime(2025, 1, 1)), ("P1", "tumor", tumor, datetime(2025, 1, 2))],
        "pair_id string, role string, file_path string, uploaded_at timestamp",
    )
    manifest = roles.join(headers, "file_path")
    cohort = Cohort(manifest, read_export_files(spark, [normal, tumor]))
    purity = cohort.sample_purity.first()
    assert purity["purity_pct"] == pytest.approx(66.67)
    candidates = cohort.candidates.collect()
    assert [(r["locus"], r["vaf_tumor"]) for r in candidates] == [("chr9:g.9", 0.3)]
    assert cohort.lines.filter(F.col("gene") == "G1").count() == 4


def test_plus_in_a_path_and_repeated_header_names(spark, tmp_path):
    path = tmp_path / "a+b 1.txt"
    path.write_text("Gene\tGene\tPos.\t\t\nTP53\tother\tp1\t\t\n")  # made up for the test
    row = read_export_files(spark, [str(path)]).select("file_path", "gene", "pos_raw", "coverage").first()
    assert tuple(row) == (str(path), "TP53", "p1", None)


def parsed_by_csv(path: str, content: str | None) -> list[tuple]:
    """The rows of one file by Python's own reader."""
    records = [r for r in csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline=""), delimiter="\t") if r]
    header = [name.strip() for name in records[0]] if records else []
    rows = []
    for number, record in enumerate(records[1:], 1):
        value = lambda name, record=record: record[header.index(name)] if name in header and header.index(name) < len(record) else ""
        rows.append((path, number, *[value(name).strip(" \t\r\n\f\v") or None for name in EXPORT_FIELDS]))
    return rows


def test_quoted_fields_match_the_csv_reader(spark):
    # Made-up files: quotes around tabs, line breaks and quotes, a mark, odd line ends and headers.
    contents = {
        "a b+%20": '\ufeffGene\tc. HGVS\tGene\t\tother\r\n\r\n"T""P\t53"\t"c.1\n\r\nA>G"\tx\t\ty\r\n  G2 \t\r\n',
        "b": 'Pos.\tGene\n"1\n\n2"\t""\n\n\tNA',
        "header only": "Gene\tPos.\n",
        "empty": "",
        "null": None,
        "long": "Gene\tAnnotation\nG\t\"" + 'x""\ty\n' * 10_000 + 'z"\n' + "\t" * 20_000 + "\n",
        "no quotes closed": 'Gene\tPos.\n5" x\tp\n',
    }
    files = spark.createDataFrame([*contents.items(), *contents.items()], "file_path string, content string")
    got = sorted(tuple(r) for r in parse_exports(files).collect())
    assert got == sorted(row for item in contents.items() for row in parsed_by_csv(*item))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_tables_match_the_csv_reader(spark, data_root, folder):
    texts = pd.read_parquet(os.path.join(data_root, folder, "export_texts.parquet")).drop_duplicates("file_path")
    got = sorted(tuple(r) for r in core.read_export_files(spark, os.path.join(data_root, folder)).collect())
    assert got == sorted(row for item in zip(texts["file_path"], texts["content"], strict=True) for row in parsed_by_csv(*item))
