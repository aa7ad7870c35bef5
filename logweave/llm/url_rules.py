"""Allowing and blocking URLs by host and path, with the most specific rule deciding.

Rules form a trie over the labels of the host, read from the right, and below each host a trie over
the segments of the path. A URL is judged by one walk down the trie, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.files import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The trie takes about 1 KB a rule on every executor.
MAX_RULES = 500_000


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


CRAWL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


class RuleTrie:
    """Finds the rule with the longest host, and among those of that host the longest path."""

    def __init__(self, rules: Iterable[Rule]):
        self.root = ({}, {})
        self.longest_end = 0
        for rule in rules:
            labels, paths = self.root
            for label in reversed(rule.host.split(".")):
                labels, paths = labels.setdefault(label, ({}, {}))
            *segments, last = rule.path.split("/")
            for segment in segments:
                paths = paths.setdefault(segment, {})
            ends = paths.setdefault(None, {})
            self.longest_end = max(self.longest_end, len(last))
            # One rule given twice with different verdicts blocks.
            if ends.get(last) != "block":
                ends[last] = rule.verdict

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The deciding rule as ``host/path`` and its verdict, or two nulls."""
        labels, paths = self.root
        names = host.split(".")
        nodes = []
        for depth, label in enumerate(reversed(names), 1):
            if label not in labels:
                break
            labels, paths = labels[label]
            nodes.append((depth, paths))
        segments = path.split("/")
        for depth, paths in reversed(nodes):
            found = None
            for at, segment in enumerate(segments):
                end = self._longest_start(segment, paths.get(None))
                if end is not None:
                    found = "/".join([*segments[:at], end]), paths[None][end]
                if segment not in paths:
                    break
                paths = paths[segment]
            if found:
                return ".".join(names[-depth:]) + found[0], found[1]
        return None, None

    def _longest_start(self, segment: str, ends: dict[str, str] | None) -> str | None:
        """The longest of ``ends`` that ``segment`` starts with, looked up by length."""
        if ends:
            for size in range(min(len(segment), self.longest_end), -1, -1):
                if segment[:size] in ends:
                    return segment[:size]
        return None


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, the deciding ``rule`` and the ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; the path runs from there to ``?``, ``#`` or the end. Both are empty for a null url
    or one without ``://``. Where no rule fits, ``rule`` is null and ``default`` is the verdict.
    Columns of these names that are already there are replaced; all rows are kept.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; one broadcast trie holds {MAX_RULES}. "
                         "Judge the rows in several passes over parts of the rules.")
    shared = pages.sparkSession.sparkContext.broadcast([tuple(rule) for rule in rules])

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        trie = RuleTrie(Rule(*rule) for rule in shared.value)
        for hosts, paths in batches:
            found = [trie.find(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
            yield pa.StructArray.from_arrays(
                [pa.array([rule for rule, _ in found], pa.string()),
                 pa.array([verdict for _, verdict in found], pa.string())], ["rule", "verdict"])

    scheme_end = F.instr("url", "://")
    rest = F.when(scheme_end > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (pages
            .withColumns({"host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
                          "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})
            .withColumn("rule", find("host", "path"))
            .withColumns({"verdict": F.coalesce("rule.verdict", F.lit(default)),
                          "rule": F.col("rule.rule")}))


def run_judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the url of every row of ``pages`` in ``folder`` by ``CRAWL_RULES``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
