"""Near duplicates, components and repeated passages against brute force."""

from __future__ import annotations

import random
import re

from logweave.llm import near_duplicates as near
from logweave.llm.components import connected_components
from logweave.llm.repeated_passages import without_repeats

SCHEMA = "doc_id long, text string, component_id string"


def made_up_texts(seed: int) -> list[str | None]:
    """Random texts with exact, near and far copies, short and empty texts."""
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two three", "a a a a a a a a a a a a a a a"]
    for _ in range(25):
        words = [f"w{draw.randrange(3_000)}" for _ in range(draw.randint(20, 120))]
        texts.append(" ".join(words))
        for changes in (0, 1, 2, 4, 8):
            copy = list(words)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = f"n{draw.randrange(10**6)}"
            texts.append(draw.choice([" ", "\t", " \n"]).join(copy).upper())
    draw.shuffle(texts)
    return texts


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components_by_force(texts: list[str | None], size: int) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = words_of((text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    least = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and least[i] != least[j]:
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return [(len(a), component) for a, component in zip(sets, least)]


def test_near_duplicates(spark, monkeypatch):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], SCHEMA).repartition(3)
    want = components_by_force(texts, 4)
    got = {r.doc_id: r for r in near.near_duplicates(docs, 4).collect()}
    assert [(got[n].n_shingles, got[n].component_id) for n in range(len(texts))] == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    monkeypatch.setattr(near, "PIECE_TEXTS", 2)  # large candidate groups meet piece by piece
    again = {r.doc_id: r.component_id for r in near.near_duplicates(docs, 4).collect()}
    assert [again[n] for n in range(len(texts))] == [component for _, component in want]


def test_near_duplicates_of_odd_tables(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(5, text, ""), (5, text, ""), (None, text, ""), (7, text, ""), (None, None, "")], SCHEMA)
    got = sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in near.near_duplicates(docs).collect())
    assert got == [(-1, -1, True), (-1, 5, False), (5, 5, True), (5, 5, True), (7, 5, False)]
    assert near.near_duplicates(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(0, 40)] + [(90, 80), (3, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {n: 0 for n in range(41)} | {80: 80, 90: 80}


def test_repeated_passages(spark):
    draw = random.Random(2)
    passages = [[f"p{n}-{k}" for k in range(draw.randint(12, 40))] for n in range(6)]
    texts: list[str | None] = [None, "", "short text"]
    for n in range(60):
        words = [f"d{n}-{k}" for k in range(draw.randint(0, 30))]
        for passage in draw.sample(passages, draw.randint(0, 3)):
            start = draw.randrange(4)
            words += passage[start:] + [f"d{n}x{len(words)}"]
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    first: dict[tuple, int] = {}
    for n, text in enumerate(texts):
        words = words_of(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), n)
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    removed = 0
    for n, text in enumerate(texts):
        words, gone = words_of(text), set()
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < n:
                gone |= set(range(k, k + 13))
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        assert (got[n].n_words, got[n].n_removed, got[n].text) == (len(words), len(gone), kept)
        removed += len(gone)
    assert removed > 200
    assert without_repeats(docs.where("false")).count() == 0
