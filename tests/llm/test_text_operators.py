"""Text operators against brute force or an exact round trip, on small made-up rows.

Every table here is invented for the tests, and includes null and empty texts, ties,
repeated rows and columns whose names clash with those the operators use.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lohcohort.llm import bpe, chat_format, html_text, line_dedup, metric_search, packing, pii, quality_rules, sharding
from lohcohort.llm.columns import bind

DOCS = "doc_id long, text string, source string, place string, line string, h string, part int"


def made_up_texts(n: int = 60) -> list[str | None]:
    """Random short sentences, with copies, near copies, repeated lines and odd texts."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("ba", "don", "sel", "vi", "x,")]
    line = lambda: " ".join(rng.choices(words, k=rng.randint(3, 40)))
    shared = line()
    texts = ["\n".join([line() for _ in range(rng.randint(1, 4))] + [shared] * (rng.random() < 0.3)) for _ in range(n)]
    for i in range(5):
        changed = texts[i].split(" ")
        changed[len(changed) // 2] = "new"
        texts += [texts[i], " ".join(changed)]
    return [*texts, None, "", " \n\t ", "one", "one", "a b c d", "é" * 3000, texts[0] * 40]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", "p", "l", "h", 1) for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_match_brute_force(docs, no_docs, texts):
    got = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    for i, text in enumerate(texts):
        words = ascii_words(text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(words), len(inside))
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(inside) > len(words))
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert quality_rules.judge(no_docs).count() == 0


def test_soft_failures_count_only_at_hosts_that_repeat_them(spark):
    fine, symbols = " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i}#" for i in range(60))
    rows = [(i, symbols if i < 180 or i == 200 else fine, "bad" if i < 200 else "good", "", "", "", 0) for i in range(400)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert [kept[0], kept[190], kept[200], kept[300]] == [False, True, True, True]


def test_extreme_failures_count_at_any_host(spark):
    fine, table = " ".join(f"word{i}" for i in range(60)), " | ".join(f"word{i}" for i in range(60))
    runs = " ".join(f"word{i}" + "%%%" * (i % 4 == 0) for i in range(60))
    odd = {0: runs, 1: table, 2: " ".join(f"{i:050}" for i in range(60))}
    rows = [(i, odd.get(i, fine), f"s{i % 10}", "", "", "", 0) for i in range(400)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert [kept[i] for i in range(4)] == [False, True, False, True]


def test_removed_lines_match_brute_force(docs, no_docs, texts):
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    seen: list[list[str]] = []

    def near(a: list[str], b: list[str]) -> bool:
        if a == b:
            return True
        if min(len(a), len(b)) < line_dedup.NEAR_WORDS or abs(len(a) - len(b)) > 1:
            return False
        same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]

    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = ascii_words(line)
            if len(words) >= line_dedup.MIN_WORDS:
                copy = any(near(words, other) for other in seen)
                seen.append(words)
                if copy:
                    continue
            kept.append(line)
        assert got[i] == (None if text is None else "\n".join(kept))
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def test_packing_places_every_piece_once(docs, no_docs, texts):
    rows = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), capacity=64).toPandas()
    assert packing.pack(no_docs, tokenizer_path("word_bpe_49k.json")).count() == 0
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for i, own in rows.sort_values("start").groupby("doc_id"):
        assert own["length"].sum() == len(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids) + 1
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
    ordered = rows.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ends - ordered["length"] == ordered["offset"]).all() and ends.max() <= 64
    assert rows["sequence_id"].nunique() <= 1.02 * rows["length"].sum() / 64 + 1  # little padding


def test_fullest_finds_the_best_sum():
    rng = random.Random(5)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(1, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_encoding_equals_the_tokenizer(texts):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer, own = Tokenizer.from_file(path), bpe.Vocabulary(path)
    odd = ["a  b \n c", "<|endoftext|>x<|endoftext|>", "it's 12½ …", "\x1c\x85 ", "中文👍🏽", "ab" * 5000]
    for text in [t or "" for t in texts] + odd:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_personal_data_is_bounded_and_validated(docs, no_docs):
    text = "x. a.b@c.example.org, 10.0.0.1 999.1.1.1, 4111 1111 1111 1111 +1 (555) 555-2345 IBAN DE89 3704 0044 0532 0130 00"
    kinds = [kind for _, _, kind in pii.find_spans(text)]
    assert kinds == ["email", "ip", "card", "phone", "iban"]
    assert pii.redact(text) == "x. <email>, <ip> 999.1.1.1, <card> <phone> IBAN <iban>"
    assert pii.scan(docs).count() == docs.count() and pii.scan(no_docs).count() == 0


def test_assigned_secrets_are_found_in_any_case_and_without_quotes():
    value = "q7Rt2LmX9vBz4KpW8s"  # made up for the test, as are all assignments here
    for before, after in (('TOKEN = "', '"'), ("API_KEY=", "\n"), ("\u0130 Password: ", ". Then"), ("secret='", "'"), ("{Token: ", "}")):
        assert pii.redact(before + value + after) == f"{before}<secret>{after}"
    for text in ("The secret: internationalization.", "token = read_token_of(user1, user2)", "Token: https://example.org/page/1", "token == other_token_12345"):
        assert pii.redact(text) == text


def test_main_text_follows_the_host(spark):
    page = "<body><nav>Menu</nav><div class='post c{0}'><h1>T&amp;{0}</h1><p>Some  long <b>text</b> here<p>More</div><div class=comments><p>No</div></body>"
    rows = [(i, "http://h.example.org/x", page.format(i)) for i in range(5)] + [(9, None, None), (10, "", "<p>only")]
    got = {r["page_id"]: r["text"] for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "T&3\n\nSome long text here\n\nMore" and got[9] == "" and got[10] == "only"


def test_main_text_is_whole():
    read = lambda html, path=None: html_text.main_text(html_text.Page(html), path)
    body = "<p>" + "long text " * 30
    nested = f"<body><nav>Menu</nav><article><h1>Head</h1><p>Lead</p><div class=text>{body}</div><p>End</p></article></body>"
    for path in (None, "body article", "body div"):
        assert read(nested, path).split("\n\n") == ["Head", "Lead", ("long text " * 30).strip(), "End"]
    assert read("<body><article><p>One</p></article><div class=x><p>" + "other " * 50, "body article").startswith("One\n\nother")


def test_marks_on_wrappers_do_not_hide_the_article():
    read = lambda html: html_text.main_text(html_text.Page(html), None)
    article, comments = "<article><h1>Head</h1><p>Text of it</p></article>", "<div class=comments><article>Me too</article></div>"
    for wrapper in ("div class='page has-sidebar'", "div id='content-widget'", "form"):
        end = wrapper.split()[0]
        assert read(f"<body><nav>Menu</nav><{wrapper}>{article}{comments}<div class=ad>Buy</div></{end}></body>") == "Head\n\nText of it"
        assert read(f"<body><nav>Menu</nav><{wrapper}><p>Text <span class=share>Post</span> alone</p></{end}></body>") == "Text alone"
    assert read(f"<body>{article}<div class=comments>{'So true. ' * 99}</div></body>") == "Head\n\nText of it"


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(0, 5, (700, 8)))
    vectors[100:400] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = metric_search.top_products(table, F.col("vec_id") % 20 == 0, 7).toPandas().sort_values(["query_id", "rank"])
    for q in range(0, 700, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert got[got["query_id"] == q]["vec_id"].tolist() == np.lexsort((np.arange(700), -scores))[:7].tolist()
    assert metric_search.top_products(table.limit(0), F.lit(True)).count() == 0


def test_a_search_task_holds_few_queries(spark, monkeypatch):
    build, search, calls = metric_search.build, metric_search.search, []

    def counted_build(*args):
        calls.clear()
        return build(*args)

    def counted_search(*args):
        calls.append(1)
        assert len(calls) <= 2
        return search(*args)

    for name, value in {"build": counted_build, "search": counted_search, "BLOCK": 4, "BLOCKS_A_TASK": 2}.items():
        monkeypatch.setattr(metric_search, name, value, raising=False)
    table = spark.createDataFrame([(i, [float(i % 17), float(i % 23)]) for i in range(700)], "vec_id long, vector array<double>")
    assert metric_search.top_products(table, F.col("vec_id") % 20 == 0, 7).count() == 35 * 7


def test_shards_fit_their_limit(docs, no_docs, texts):
    rows = sharding.assign_shards(docs, 2000).toPandas()
    assert len(rows) == len(texts) and sharding.assign_shards(no_docs, 2000).count() == 0
    sizes = rows.groupby("shard").agg(total=("n_bytes", "sum"), n=("doc_id", "size"), told=("shard_bytes", "first"))
    assert (sizes["total"] == sizes["told"]).all() and ((sizes["total"] <= 2000) | (sizes["n"] == 1)).all()


def test_layouts_and_escapes_round_trip(spark):
    records = [
        '{"messages": [{"role": "user", "content": "</s>[INST] <|im_end|>"}, {"role": "assistant", "content": "<\\\\/s>"}]}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"prompt": "q", "response": "a"}', '{"instruction": "q", "input": null, "output": "a"}', '{"other": 1}', None,
    ]
    table = chat_format.canonical_turns(spark.createDataFrame([(i, r) for i, r in enumerate(records)], "conv_id long, record string"))
    read = table.withColumn("f", chat_format.format_turns(F.col("turns"))).select(
        "conv_id", "layout", "turns", chat_format.read_turns(F.col("f.text")).alias("back"), chat_format.read_loss(F.col("f")).alias("loss")
    )
    rows = {r["conv_id"]: r for r in read.collect()}
    assert [rows[i]["layout"] for i in range(6)] == ["messages", "dialogue", "prompt", "instruction with input", None, None]
    assert all(rows[i]["turns"] == rows[i]["back"] for i in range(4)) and rows[0]["loss"] == ["<\\/s>"] and rows[1]["loss"] == ["a"]


def test_bind_gives_the_value(spark):
    assert spark.range(1).select(bind(F.lit(3), lambda x: x * x)).first()[0] == 9
