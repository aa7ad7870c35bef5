"""Removing repeated lines against a plain Python version."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logweave.llm import repeated_lines as lines

DOCS = "doc_id long, text string, line string, place string"
BLANKS = " \t\n\v\f\r"
FOLD = {code: code + 32 for code in range(65, 91)}


def by_force(docs: list[tuple]) -> list[tuple]:
    holders: dict[str, set] = {}
    for doc, text, *_ in docs:
        for line in (text or "").split("\n") if doc is not None else []:
            key = line.strip(BLANKS).translate(FOLD)
            if len(key) >= 20:
                holders.setdefault(key, set()).add(doc)
    want = []
    for doc, text, *_ in docs:
        own = (text or "").split("\n")
        kept = [line for line in own if doc is None
                or len(found := holders.get(line.strip(BLANKS).translate(FOLD), set())) < 3 or max(found) == doc]
        want.append((doc, len(own), len(own) - len(kept), "\n".join(kept)))
    return sorted(want, key=str)


def made_up_docs(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    pool = [f"line number {n} of the pool" + "é" * (n % 3) for n in range(60)] + [
        "", "short", "é" * 19, "é" * 20, "ends in a blank here ", " an em space is no blank"]
    docs = []
    for n in range(300):
        own = [draw.choice(pool[:draw.choice([3, 66])]) for _ in range(draw.randint(0, 12))]
        own = [draw.choice(["", " ", "\t\r", "\x0b\x0c"]) + (x.upper() if draw.random() < .2 else x) + draw.choice(
            ["", " ", "\r"]) for x in own] + ["a line of the document " + str(draw.randrange(200))]
        docs.append((n - 20, "\n".join(own) + draw.choice(["", "\n", "\n\n"]), "x", "y"))
    # Odd rows made up for the test: no id, no text, a copy, another text under a used id, a long text.
    return docs + [(None, docs[0][1], "", ""), (1000, None, "", ""), (1001, "", "", ""), docs[7],
                   (5, docs[8][1], "", ""), (1002, (pool[1] + "\n") * 50_000, "", "")]


@pytest.mark.parametrize("partitions,batch", [(1, 10_000), (7, 10), (40, 3)])
def test_equals_plain_version(spark, partitions, batch):
    """Many partitions and short batches cut the groups of equal lines everywhere."""
    docs = made_up_docs(partitions)
    conf = {"spark.sql.shuffle.partitions": partitions, "spark.sql.execution.arrow.maxRecordsPerBatch": batch,
            "spark.sql.adaptive.coalescePartitions.enabled": False}
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        table = spark.createDataFrame(docs, DOCS).repartition(3)
        got = sorted(map(tuple, lines.without_repeated_lines(table).collect()), key=str)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == by_force(docs)


def test_bitmaps_and_empty_tables(spark):
    shared = "this line is found in three documents"
    docs = spark.createDataFrame([(n, f"first\n{shared}\nlast", "", "") for n in range(3)], DOCS)
    maps = lines.keep_bitmaps(docs.withColumn("version", F.hash("text"))).collect()
    assert {r.doc_id: lines.kept_lines(["a", "b", "c", "d"], bytes(r.keep)) for r in maps} == {
        0: ["a", "c", "d"], 1: ["a", "c", "d"]}
    assert lines.without_repeated_lines(docs.limit(0)).collect() == []
