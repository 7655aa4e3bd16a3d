"""Spelling variants against brute force, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lohcohort.llm import spelling

ROWS = "word string, gram string, near string, n long"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words() -> list[str]:
    """Words of few letters, so that grams repeat, with variants of variants and a very long word."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(150)]
    chain = ["planets", "planetz", "planez", "plané"]
    counted = [w for w in words for _ in range(rng.choice([1, 4, 5, 30, 200]))]
    return counted + chain[:1] * 700 + chain[1:2] * 130 + chain[2:3] * 6 + ["aaaaaa" * 500] * 5 + ["aaaaaa" * 500 + "b"] * 25


@pytest.mark.parametrize("rare", [0, 20])
def test_variants_match_brute_force(spark, monkeypatch, rare):
    monkeypatch.setattr(spelling, "RARE", rare)
    occurrences = made_up_words()
    rows = [(w, "g", "x", 1) for w in occurrences] + [(None, "g", None, None), ("", "", "", 0)] * 6
    got = {r["word"]: r for r in spelling.spelling_variants(spark.createDataFrame(rows, ROWS)).collect()}
    n = {w: c for w, c in Counter(occurrences).items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 5 * n[w] else None for w, f in form.items()}
    assert got.keys() == n.keys() and sum(f is not None for f in form.values()) > 5
    for word, row in got.items():
        root = word
        while form[root]:
            root = form[root]
        assert tuple(row) == (word, form[word], root, n[word], len(near[word]), n.get(form[word]))
    assert got["planez"]["root"] == "planets"
    assert spelling.spelling_variants(spark.createDataFrame([], ROWS)).count() == 0


def test_runs_of_letters(spark):
    docs = [(1, "Élan VITAL, kitchens kitchen-Garden 12345678"), (2, None), (None, "naïveté\nnaïveté")]
    runs = spelling.letter_runs(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(r["word"] for r in runs.collect()) == ["garden", "kitchen", "kitchens", "naïveté", "naïveté"]
