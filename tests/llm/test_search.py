"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from logweave.llm import ranked_search as search

DOCS = "doc_id long, text string, item_id string"
ITEMS = "item_id string, text string, doc_id string"


def terms_of(text: str | None) -> list[str]:
    fold = {code: code + 32 for code in range(65, 91)}
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(fold))


def ranked_by_force(docs: list[tuple], items: dict, hits: int = 10) -> dict:
    counts = [(doc, Counter(terms_of(text))) for doc, text, _ in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    found = {}
    for item, text in items.items():
        rows = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * n // total if total else 25
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text))
            if score:
                rows.append((-score, doc is None, doc or 0))
        found[item] = [(rank, None if no_id else doc, -score)
                       for rank, (score, no_id, doc) in enumerate(sorted(rows)[:hits], 1)]
    return found


def made_up_docs(draw: random.Random, rows: int) -> list[tuple]:
    common = [f"w{n}" for n in range(400)] + ["ÉTÉ", "été", "naïve", "x-ray", "A_b", "中文"]
    docs = [(n, draw.choice([" ", ", ", "\n"]).join(
        common[min(int(draw.expovariate(0.02)), len(common) - 1)] for _ in range(draw.randint(1, 200))), "x")
        for n in range(rows)]
    # Odd rows made up for the test: no text, no terms, no id, a copy of a row, and a very long text.
    return docs + [(rows, None, "x"), (rows + 1, " .,-\n", "x"), (None, docs[3][1], "x"), docs[5],
                   (rows + 2, "w1 w2 " * 30_000, "x")]


@pytest.mark.parametrize("bucket", [7, 256])
def test_equals_scoring_everything(spark, monkeypatch, bucket):
    monkeypatch.setattr(search, "BUCKET_DOCS", bucket)
    monkeypatch.setattr(search, "RUN_ENTRIES", 5_000)
    draw = random.Random(bucket)
    docs = made_up_docs(draw, 600)
    items = {f"i{n}": docs[draw.randrange(600)][1][:draw.randint(5, 300)] for n in range(40)}
    items |= {"none": None, "unknown": "zzz qqq", "twice": "w7 w7 w7 w200", None: "w3 w300"}
    rows = [(item, text, "x") for item, text in items.items()]
    got = {}
    for r in search.ranked_search(spark.createDataFrame(docs, DOCS).repartition(5),
                                  spark.createDataFrame(rows + rows[:3], ITEMS)).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    want = ranked_by_force(docs, items)
    assert {item: sorted(found) for item, found in got.items()} == {i: w for i, w in want.items() if w}


def test_blocks_of_queries_and_shared_ids(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_docs(random.Random(1), 50), DOCS)
    items = spark.createDataFrame([("a", "w1 w9", ""), ("a", "w12", ""), ("b", "w30 w2", "")], ITEMS)
    whole = sorted(map(tuple, search.ranked_search(docs, items).collect()))
    monkeypatch.setattr(search, "BLOCK_BYTES", 4)
    assert sorted(map(tuple, search.ranked_search(docs, items).collect())) == whole
    joined = spark.createDataFrame([("a", "w12 w1 w9", ""), ("b", "w30 w2", "")], ITEMS)
    assert sorted(map(tuple, search.ranked_search(docs, joined).collect())) == whole


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "")], DOCS), spark.createDataFrame([("i", "a", "")], ITEMS)
    assert search.ranked_search(docs.limit(0), items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).count() == 0
