"""Grouping spelling variants: rare words that differ from a frequent one by a single edit.

A word's letters are counted. One edit changes the counts of at most two letters, by one each, so words
with close counts are searched with k-d trees, and only those are compared letter by letter. Counts are
kept as bits (a letter's first, second, ... occurrence), so a box is the bits that all of its words have and
the bits that any of them has, and its distance from a word is a count of bits.

A tree over a sample of the words cuts the space into cells. Every word is kept in one cell, and visits the
others that an edit could lead to: cells of words as long as itself, and of words one letter longer.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.samples import bounded_sample
from logweave.operators.materialize import checkpointed

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
# A word is a variant of a near one that occurs at least this many times as often.
MIN_RATIO = 5

SAMPLE_WORDS = 50_000
CELL_WORDS = 20_000
LEAF_WORDS = 24

# Letters share 32 counters of up to 4. Shared and full counters only lead to more comparisons.
COUNTERS, LEVELS = 32, 4

# Words are counted in batches of about this many different ones, and texts cut at about this length.
HELD_WORDS = 200_000
PIECE_CHARS = 1 << 20
COMPARED_LETTERS = 1 << 22


def count_words(docs: DataFrame, letters: str = LETTERS, min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """The words in ``docs`` with their number of occurrences ``n``: maximal runs of ``letters`` (the inside
    of a regular-expression class) in lower case. Only A-Z are lower-cased. Null texts have no words."""
    run, gap = re.compile(f"[{letters}]+"), re.compile(f"[^{letters}]")

    def pieces(text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > PIECE_CHARS:
            cut = gap.search(text, start + PIECE_CHARS)
            if not cut:
                break
            yield text[start:cut.start()]
            start = cut.end()
        yield text[start:]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for piece in pieces((text.as_py() or "").encode().lower().decode()):
                    found.update(run.findall(piece))
                if len(found) > HELD_WORDS:
                    yield as_batch(found)
                    found.clear()
        yield as_batch(found)

    def as_batch(found: Counter) -> pa.RecordBatch:
        words = [word for word in found if len(word) >= min_letters]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()),
                                           pa.array([found[word] for word in words], pa.int64())], ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def letter_bits(words: list[str]) -> np.ndarray:
    """Letter counts of each word as bits, in two 64-bit numbers a word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.bincount(row * COUNTERS + codes % COUNTERS, minlength=len(words) * COUNTERS)
    bits = counts.reshape(-1, COUNTERS, 1) > np.arange(LEVELS)
    return np.packbits(bits.reshape(len(words), -1), axis=1).view(np.uint64)


def excess(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many of ``bits`` are not in ``others``."""
    return np.bitwise_count(bits & ~others).sum(-1, dtype=np.uint8)


@dataclass
class Node:
    """A box of letter counts: the bits that all its words have, and those that any has. ``rows`` are the
    positions of its words; inner nodes have two ``halves`` instead."""

    least: np.ndarray
    most: np.ndarray
    rows: np.ndarray | None = None
    halves: tuple[Node, Node] | None = None


def build_tree(bits: np.ndarray, rows: np.ndarray, leaf: int, box: tuple | None = None) -> Node:
    """A k-d tree over ``bits[rows]``, halved by the letter count that comes closest to the middle.

    Boxes fit their words tightly, or, if the tree starts from a ``box``, fill it without gaps.
    """
    own = bits[rows]
    least, most = box or (np.bitwise_and.reduce(own), np.bitwise_or.reduce(own))
    if len(rows) > leaf:
        flags = np.unpackbits(own.view(np.uint8), axis=1)
        with_bit = flags.sum(0, dtype=np.int64)
        best = int(np.argmin(np.abs(2 * with_bit - len(rows))))
        if 0 < with_bit[best] < len(rows):
            high = flags[:, best].astype(bool)
            mark = np.packbits(np.arange(flags.shape[1]) == best).view(np.uint64)
            boxes = ((least | mark, most), (least, most & ~mark)) if box else (None, None)
            return Node(least, most, halves=(build_tree(bits, rows[high], leaf, boxes[0]),
                                             build_tree(bits, rows[~high], leaf, boxes[1])))
    return Node(least, most, rows=rows)


def leaves(node: Node) -> Iterator[Node]:
    for half in node.halves or ():
        yield from leaves(half)
    if node.halves is None:
        yield node


def search(node: Node, bits: np.ndarray, asked: np.ndarray, rows: np.ndarray, longer: int) -> Iterator[tuple]:
    """Pairs (row of ``asked``, row of ``bits``) of words whose letter counts are one edit apart.

    The words in the tree have ``longer`` (0 or 1) letters more than those asked for. One edit then takes
    away at most ``1 - longer`` letters and adds at most one.
    """
    rows = rows[(excess(asked[rows], node.most) <= 1 - longer) & (excess(node.least, asked[rows]) <= 1)]
    if not len(rows):
        return
    for half in node.halves or ():
        yield from search(half, bits, asked, rows, longer)
    if node.halves is None:
        mine, found = asked[rows][:, None], bits[node.rows][None]
        near = (excess(mine, found) <= 1 - longer) & (excess(found, mine) <= 1)
        left, right = np.nonzero(near)
        yield rows[left], node.rows[right]


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, one row a word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes.reshape(len(words), len(words[0]))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``short`` becomes that of ``long`` by exactly one replaced or added letter."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= short.shape[1]


# For each length of words the boxes of its cells: the bits that their words must and may have.
Cells = dict[int, list[tuple[np.ndarray, np.ndarray]]]


def cut_cells(words: list[str], share: float) -> Cells:
    """Cells of words by length and letter counts, cut by a tree over a sample with this ``share`` of all words."""
    cells, everything = {}, (np.zeros(2, np.uint64), ~np.zeros(2, np.uint64))
    for length, rows in _by_length(words) if words else ():
        bits = letter_bits([words[row] for row in rows])
        tree = build_tree(bits, np.arange(len(rows)), max(int(CELL_WORDS * share), 1), everything)
        cells[length] = [(leaf.least, leaf.most) for leaf in leaves(tree)]
    return cells


def near_cells(cells: Cells, bits: np.ndarray, length: int, longer: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each cell of words with ``length + longer`` letters: its number, the rows of ``bits`` that an edit could
    lead there, and which of them belong there themselves."""
    for number, (least, most) in enumerate(cells.get(length + longer, [(0, None)])):
        if most is None:  # a length that the sample lacks has one cell
            yield number, np.arange(len(bits)), np.full(len(bits), not longer)
            continue
        over, under = excess(bits, most), excess(least, bits)
        rows = np.flatnonzero((over <= 1 - longer) & (under <= 1))
        yield number, rows, (over[rows] + under[rows] == 0) & (not longer)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def _near_in_cell(words: list[str], n: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word, given the words of a cell (``own``) and its visitors: how many near words the cell adds,
    and the position and count of the most frequent one (-1 and 0 if none)."""
    names = np.argsort(np.argsort(np.array([word.encode() for word in words], object)))
    near, best, best_n = np.zeros(len(words), np.int64), np.full(len(words), -1), np.zeros(len(words), np.int64)

    def add(rows: np.ndarray, others: np.ndarray) -> None:
        np.add.at(near, rows, 1)
        order = np.lexsort((names[others], -n[others], rows))
        rows, others = rows[order], others[order]
        first = np.append(True, rows[1:] != rows[:-1])
        rows, others = rows[first], others[first]
        better = (best[rows] < 0) | (n[others] > best_n[rows]) | (
            (n[others] == best_n[rows]) & (names[others] < names[best[rows]]))
        best[rows[better]], best_n[rows[better]] = others[better], n[others[better]]

    groups = dict(_by_length(words))
    (length,) = {len(words[row]) for row in np.flatnonzero(own)} or {0}
    kept = groups.get(length, np.zeros(0, np.int64))
    kept = kept[own[kept]]
    if not len(kept):
        return near, best, best_n
    bits = letter_bits([words[row] for row in kept])
    letters = letters_of([words[row] for row in kept])
    tree = build_tree(bits, np.arange(len(kept)), LEAF_WORDS)
    for longer in (0, 1):
        asking = groups.get(length - longer, np.zeros(0, np.int64))
        if not len(asking):
            continue
        asked = letter_bits([words[row] for row in asking])
        own_letters = letters_of([words[row] for row in asking])
        held, pairs = [], 0

        def compare() -> None:
            left, right = map(np.concatenate, zip(*held))
            same = one_edit(own_letters[left], letters[right])
            left, right = asking[left[same]], kept[right[same]]
            if len(left):
                add(left, right)
                if longer:  # both find each other here; words of equal length visit each other's cells
                    add(right, left)

        for found in search(tree, bits, asked, np.arange(len(asking)), longer):
            held.append(found)
            pairs += len(found[0])
            if pairs * length > COMPARED_LETTERS:
                compare()
                held, pairs = [], 0
        if held:
            compare()
    return near, best, best_n


def near_words(words: DataFrame) -> DataFrame:
    """Every word of ``words`` (``word`` and ``n``) that has near words: how many (``n_near``), and the most
    frequent one (``near``, ``near_n``; of several, the first in code-point order).

    Two words are near if one letter inserted, deleted or replaced turns one into the other.
    """
    total = words.count()
    sample = [row.word for row in bounded_sample(words, "word", SAMPLE_WORDS).select("word").collect()]
    cells = words.sparkSession.sparkContext.broadcast(cut_cells(sample, len(sample) / max(total, 1)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            for length, rows in _by_length(words) if words else ():
                bits = letter_bits([words[row] for row in rows])
                for longer in (0, 1):
                    for cell, near, own in near_cells(cells.value, bits, length, longer):
                        chosen = batch.take(pa.array(rows[near]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(near), length + longer), pa.int32()),
                             pa.array(np.full(len(near), cell), pa.int32()),
                             chosen.column("word"), chosen.column("n"), pa.array(own, pa.bool_())],
                            ["letters", "cell", "word", "n", "own"])

    def compare(cell: pa.Table) -> pa.Table:
        words = cell["word"].to_pylist()
        near, best, best_n = _near_in_cell(words, cell["n"].to_numpy(), cell["own"].to_numpy())
        found = np.flatnonzero(near)
        return pa.table({"word": cell["word"].take(pa.array(found)), "n_near": pa.array(near[found]),
                         "near": cell["word"].take(pa.array(best[found])), "near_n": pa.array(best_n[found])})

    return (words.mapInArrow(visit, "letters int, cell int, word string, n long, own boolean")
            .groupBy("letters", "cell")
            .applyInArrow(compare, "word string, n_near long, near string, near_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n")))


def _roots(forms: DataFrame, largest: int, ratio: int) -> DataFrame:
    """Follows ``form`` from each ``word`` to the last one (``root``).

    Counts rise by ``ratio`` with every step, which bounds the steps; each join doubles those taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    steps = max(math.log(max(largest, 1), ratio), 1)
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(words: DataFrame, ratio: int = MIN_RATIO) -> DataFrame:
    """Each word of ``words`` with the more frequent word that it is a variant of.

    ``words`` has distinct ``word`` and their occurrences ``n``, ``ratio`` is above 1. ``form`` is the most frequent near word, if it
    occurs at least ``ratio`` times as often (else null), ``form_n`` its occurrences, and ``root`` the last word
    when forms are followed from word to word. ``n_near`` is the number of near words. Rows with a null
    ``word`` or ``n`` are left out.
    """
    words = checkpointed(words.select("word", F.col("n").cast("long")).where("word is not null and n is not null"))
    near = checkpointed(words.join(near_words(words), "word", "left"))
    is_form = F.col("near_n") >= ratio * F.col("n")
    judged = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"))
    roots = _roots(judged.where("form is not null"), words.agg(F.max("n")).first()[0] or 1, ratio)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
