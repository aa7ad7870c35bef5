"""Heuristic quality rules for documents, applied as a short-circuit cascade.

A document is dropped by the first rule that it fails, so the order of the rules decides how much
work is done. Cost and rejections of each rule are estimated on a sample, and the rules that reject
most for their cost come first. A rule costs as much as it has to read, so the order is the same in
every run. It never changes which documents are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.samples import bounded_sample
from logweave.sources.files import read_table

BLANKS = " \t\n\x0b\f\r"
SAMPLE_ROWS = 1_000

LEAST_WORDS = 50
REPEAT_WINDOW = 3


class Rule(NamedTuple):
    """A document fails the rule where ``fails`` is true; null counts as false. To tell, the rule reads
    ``cost`` values or characters."""

    name: str
    fails: Column
    cost: Column


def base_measures(docs: DataFrame) -> DataFrame:
    """Adds word, symbol and repetition counts of each whole ``text`` (null counts as empty).

    Words are separated by space, tab, LF, VT, FF and CR. ``n_dup_lines`` counts lines with a word
    that equal an earlier line; ``n_repeat_words`` counts the words in three-word windows that occur
    more than once in the text. ``base_failed`` marks texts with fewer than 50 words or with more
    than half of their words repeated. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    with_words = docs.withColumns({
        "_words": F.array_remove(F.split(text, f"[{BLANKS}]+"), ""),
        "_lines": lines,
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")})
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_words") - REPEAT_WINDOW),
        lambda at: F.struct(F.xxhash64(*[F.get("_words", at + k) for k in range(REPEAT_WINDOW)])
                            .alias("window"), at.alias("at")))
    in_order = with_words.withColumn(
        "_windows", F.when(F.size("_words") >= REPEAT_WINDOW, F.sort_array(windows)))
    # Equal windows are neighbours after sorting.
    repeated = F.filter("_windows", lambda one, k: (
        F.get("_windows", k - 1)["window"].eqNullSafe(one["window"])
        | F.get("_windows", k + 1)["window"].eqNullSafe(one["window"])))
    covered = F.flatten(F.transform(
        repeated, lambda one: F.sequence(one["at"], one["at"] + REPEAT_WINDOW - 1)))
    measured = in_order.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")})
    return (measured.drop("_words", "_lines", "_windows")
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def prose_rules() -> list[Rule]:
    """Rules for running prose, on ``text`` and the base measures."""
    words, numbers, whole_text = F.col("n_words"), F.lit(2), F.length("text")
    return [
        Rule("many symbols", 10 * F.col("n_symbols") > words, numbers),
        Rule("repeated lines", 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"), numbers),
        Rule("odd word length", ~F.col("word_chars").between(2 * words, 15 * words), numbers),
        Rule("mostly capitals", 2 * F.regexp_count("text", F.lit(r"\p{Lu}")) > F.col("word_chars"),
             whole_text),
        Rule("few letters", 10 * F.regexp_count("text", F.lit(r"\p{L}")) < 6 * F.col("word_chars"),
             whole_text),
    ]


def by_rejection_per_cost(docs: DataFrame, rules: Sequence[Rule], key: str,
                          rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Orders ``rules`` by rejected rows per cost, both estimated on about ``rows`` rows of ``docs``.

    Rules that reject as much for their cost stay in the order given."""
    sample = bounded_sample(docs, key, rows)
    gains = sample.agg(*[
        (F.count_if(rule.fails) / F.greatest(F.sum(rule.cost), F.lit(1))).alias(str(at))
        for at, rule in enumerate(rules)]).first()
    return [rules[at] for at in sorted(range(len(rules)), key=lambda at: -(gains[at] or 0))]


def passes_all(rules: Sequence[Rule], failed: Column) -> Column:
    """True where neither ``failed`` nor any rule holds; later rules are not evaluated after one
    that fails."""
    verdict = F.when(failed, False)
    for rule in rules:
        verdict = verdict.when(rule.fails, False)
    return verdict.otherwise(True)


def judge_quality(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Adds the base measures and ``kept``. All rows are returned; empty texts are not kept."""
    rules = by_rejection_per_cost(base_measures(docs), prose_rules(), key)
    return base_measures(docs).withColumn("kept", passes_all(rules, F.col("base_failed")))


def run_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for all ``documents`` in ``folder``."""
    return judge_quality(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
