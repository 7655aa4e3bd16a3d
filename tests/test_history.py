"""Revisions and candidate changes over time, on made-up uploads of two pairs."""

from __future__ import annotations

import tempfile
from datetime import datetime

from lohcohort.operators.exports import ALL_FIELDS, REQUIRED_HEADERS
from lohcohort.plans.history import candidate_changes
from lohcohort.streaming.revisions import PurityRevisions

HEADER = "\t".join(REQUIRED_HEADERS)
MANIFEST = "pair_id string, role string, file_path string, uploaded_at timestamp, header_line string"


def day(n: int) -> datetime:
    return datetime(2025, 1, n)


UPLOADS = [
    ("a", "tumor", "a1.txt", day(1), HEADER),
    ("a", "normal", "n.txt", day(2), HEADER),
    ("a", "tumor", "a2.txt", day(3), HEADER),
    ("a", "tumor", "broken.txt", day(4), "Gene"),
    ("b", "normal", "n.txt", day(2), HEADER),
    ("b", "normal", "n.txt", day(2), HEADER),
]
LINES = {"n.txt": {100: 50}, "a1.txt": {100: 80, 200: 30}, "a2.txt": {100: 75, 300: 20}, "broken.txt": {400: 10}}


def calls(spark):
    rows = []
    for path, sites in LINES.items():
        for i, (position, percent) in enumerate(sites.items()):
            fields = dict.fromkeys(ALL_FIELDS) | {"gene": "TP53", "pos_raw": f"1 [chr1:g.{position} (hg19)]", "coverage": f"{percent}% (90)"}
            rows.append((path, i + 1, *fields.values()))
    return spark.createDataFrame(rows * 2, "file_path string, line_no int, " + ", ".join(f"{f} string" for f in ALL_FIELDS))


def test_revisions_do_not_depend_on_batches(spark):
    lines = calls(spark).cache()
    whole = [
        ("a", day(1), day(2), None, "a1.txt", None, 0, 2),
        ("a", day(2), day(3), "n.txt", "a1.txt", 75.0, 1, 1),
        ("a", day(3), day(4), "n.txt", "a2.txt", 66.67, 1, 1),
        ("a", day(4), None, "n.txt", None, None, 1, 0),
        ("b", day(2), None, "n.txt", None, None, 1, 0),
    ]
    # All at once, in order with the last batch repeated, and with the first upload arriving last.
    for order in ([UPLOADS], [UPLOADS[:1], UPLOADS[1:3], UPLOADS[3:], UPLOADS[3:]], [UPLOADS[1:], UPLOADS[:1]]):
        kept = PurityRevisions(spark, tempfile.mkdtemp(prefix="lohcohort-test-"), lines, spark.createDataFrame([], MANIFEST).schema)
        for number, uploads in enumerate(order):
            kept.apply(spark.createDataFrame(uploads, MANIFEST), number)
        rows = kept.result().select("pair_id", "valid_from", "valid_to", "normal_file", "tumor_file", "purity_pct", "n_sites", "n_candidates")
        assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == whole


def test_candidates_enter_and_leave(spark):
    changes = candidate_changes(spark.createDataFrame(UPLOADS, MANIFEST), calls(spark))
    assert sorted(tuple(r) for r in changes.select("changed_at", "change", "locus").collect()) == [
        (day(1), "added", "chr1:g.100"),
        (day(1), "added", "chr1:g.200"),
        (day(2), "withdrawn", "chr1:g.100"),
        (day(3), "added", "chr1:g.300"),
        (day(3), "withdrawn", "chr1:g.200"),
        (day(4), "withdrawn", "chr1:g.300"),
    ]
