"""Very long texts, uneven lists and uneven vectors, made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lohcohort.llm import chat_format, metric_search


def test_texts_of_any_length_become_turns(spark):
    text = F.repeat(F.lit("abcdefg"), 3_000_001)
    long = spark.range(1).select(F.concat(F.lit('{"messages": [{"role": "user", "content": "'), text, F.lit('"}]}')).alias("record"))
    row = chat_format.canonical_turns(long).select("layout", F.char_length(F.col("turns")[0]["text"]).alias("n")).first()
    assert tuple(row) == ("messages", 21_000_007)


def test_every_object_of_a_list_counts_for_its_layout(spark):
    records = ['{"messages": [{"role": "user"}, null, {"role": "assistant", "content": "a"}]}', '{"messages": []}', '{"messages": "[{]"}', '{"prompt": "[{}]", "response": "a"}', "[", None]
    table = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    rows = {r["conv_id"]: r for r in chat_format.canonical_turns(table).collect()}
    assert [rows[i]["layout"] for i in range(6)] == ["messages", None, None, "prompt", None, None]
    assert [tuple(t) for t in rows[0]["turns"]] == [("user", ""), ("", ""), ("assistant", "a")]


def test_vectors_of_another_length_take_no_part(spark):
    big = float(2**24 + 1)
    rows = [(0, [1.0, big]), (1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [1.0]), (4, []), (5, None), (6, [1.0, None]), (7, [1.0, float("inf")]), (0, [1.0, big])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = metric_search.top_products(table, F.col("vec_id") == 0, 5).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2**24 + 1), (0, 2, 2, 1)]
    assert metric_search.top_products(table.filter("vec_id = 4"), F.lit(True)).count() == 0


def test_search_of_given_vectors(spark, small_tables):
    found = metric_search.nearest_embeddings(spark, small_tables)
    n = spark.read.parquet(os.path.join(small_tables, "embeddings.parquet")).filter("vec_id % 20 = 0 and embedding is not null").count()
    assert 0 < found.select("query_id").distinct().count() <= n
