"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random

from logweave.llm import spelling_variants as spellings

WORDS = "word string, n long, form string"


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_force(words: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    forms, found = {}, {}
    for word, n in words.items():
        others = sorted((-m, other) for other, m in words.items() if near(word, other))
        best = others[0] if others and -others[0][0] >= ratio * n else None
        forms[word] = best and best[1]
        found[word] = (n, len(others), best and -best[0])
    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word
    return {word: (forms[word], root(word), *found[word]) for word in words}


def made_up_words(seed: int, size: int) -> dict[str, int]:
    """Random words with chains of edited copies, ties, anagrams, letters beyond a-z and a very long word."""
    draw = random.Random(seed)
    words = {"": 3, "a": 20, "ab": 4, "x" * 3_000: 5, "x" * 2_999: 50, "中文字": 7, "中文": 90, "😀😀": 8, "😀": 8}
    while len(words) < size:
        word = "".join(draw.choice(["an", "er", "st", "o", "é", "ÿ", "q"]) for _ in range(draw.randint(2, 7)))
        n = 5 ** draw.randint(1, 6)
        for _ in range(draw.randint(1, 8)):
            words.setdefault(word, n)
            place = draw.randrange(len(word))
            word = word[:place] + draw.choice(["", draw.choice("anerst"), word[place] + draw.choice("anoé")]) + word[place + 1:]
            n = max(n // draw.choice([1, 4, 5, 6]), 1)
            if not word:
                break
    return words


def result(table) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spellings.spelling_variants(table).collect()}


def test_equals_comparing_all(spark, monkeypatch):
    words = made_up_words(1, 1_500)
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()] + [(None, 5, "x")], WORDS).repartition(4)
    want = by_force(words)
    assert result(table) == want
    assert any(form and root != form for form, root, *_ in want.values())
    # Small cells, a sample that lacks many words and lengths, and small steps cut the search everywhere.
    monkeypatch.setattr(spellings, "CELL_WORDS", 40)
    monkeypatch.setattr(spellings, "SAMPLE_WORDS", 150)
    monkeypatch.setattr(spellings, "LEAF_WORDS", 3)
    monkeypatch.setattr(spellings, "COMPARED_LETTERS", 500)
    assert result(table) == want


def test_counting_words(spark, monkeypatch):
    monkeypatch.setattr(spellings, "PIECE_CHARS", 50)
    monkeypatch.setattr(spellings, "HELD_WORDS", 3)
    texts = ["Étable étable ÉTABLE", None, "", "Letter letter-LETTER x9letter " * 40, "a" * 500, "short words only"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string")
    got = {r.word: r.n for r in spellings.count_words(docs, min_count=1).collect()}
    assert got == {"letter": 160, "Étable": 2, "étable": 1, "a" * 500: 1}
    assert {r.word for r in spellings.count_words(docs).collect()} == {"letter"}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], WORDS)
    assert spellings.spelling_variants(nothing).collect() == []
    assert spellings.count_words(nothing.withColumnRenamed("form", "text")).collect() == []
