"""Ranking all documents for each of a set of query texts, with whole-number scores.

A document is a vector of term impacts, a query one of term weights, and a score is their product.
Each task orders its documents by the length of their vectors, a run at a time, and cuts them into buckets. A product is
at most the product of both lengths, so once a bucket cannot reach a query's tenth best score so far,
neither can any later one. Inside a bucket the products over a query's few heaviest terms, plus the
most that the other terms can add, rule out most documents. The rest are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.word_hashes import hashed_words
from logweave.operators.ranking import top_k_per_group
from logweave.sources.files import read_table

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERM_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

HITS = 10
BUCKET_DOCS = 256
HEAVY_TERMS = 6
# A task orders its documents in runs of at most about this many known terms.
RUN_ENTRIES = 2_000_000

# Query texts are sent to the tasks in blocks of about this many bytes; each block reads the documents
# twice. A block holds hundreds of thousands of ordinary queries.
BLOCK_BYTES = 32 << 20

# Bounds are computed in floating point, so they are widened a little before they rule anything out.
SLACK = 1 + 1e-6

DOC_COUNT, TERM_COUNT = -1, -2


@dataclass
class Query:
    """Positions of a query's terms in the vocabulary, and how often each occurs in it."""

    terms: np.ndarray
    repeats: np.ndarray


@dataclass
class TermTable:
    """A vocabulary of sorted term hashes with the weight of each, and the totals of the documents."""

    hashes: np.ndarray
    weights: np.ndarray
    docs: int
    terms: int


def _find(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``hashes`` are in the vocabulary, and where in it."""
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    found = np.flatnonzero(vocabulary[place] == hashes)
    return found, place[found]


def _known_terms(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple]:
    """For a piece of the texts at a time: the number of its first text, the number of terms in each
    text, and text, vocabulary term and occurrences of all terms that are in the vocabulary."""
    for words in hashed_words(texts, fold_case=True, separators=TERM_SEPARATORS):
        sizes = np.diff(words.offsets)
        found, place = _find(vocabulary, words.hashes)
        text = np.searchsorted(words.offsets, found, "right") - 1
        pairs, repeats = np.unique(text * max(len(vocabulary), 1) + place, return_counts=True)
        yield words.first, sizes, *np.divmod(pairs, max(len(vocabulary), 1)), repeats


def term_table(docs: DataFrame, vocabulary: np.ndarray) -> TermTable:
    """Counts documents, terms, and documents per vocabulary term over all ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, texts, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for _, sizes, _, terms, _ in _known_terms(batch.column("text"), vocabulary):
                holders += np.bincount(terms, minlength=len(vocabulary))
                texts += int((sizes > 0).sum())
                total += int(sizes.sum())
        seen = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, [DOC_COUNT, TERM_COUNT])),
             pa.array(np.append(holders[seen], [texts, total]))], ["term", "n"])

    counted = (docs.select("text").mapInArrow(count, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    counts = dict(zip(counted["term"].to_pylist(), counted["n"].to_pylist()))
    n = counts.pop(DOC_COUNT, 0)
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(term, 0) + 1)))
               for term in range(len(vocabulary))]
    return TermTable(vocabulary, np.array(weights, np.int64), n, counts.get(TERM_COUNT, 0))


def _length_terms(sizes: np.ndarray, table: TermTable) -> np.ndarray:
    """How much the length of each document damps its impacts: 100 at the mean length."""
    if int(sizes.max(initial=0)) * table.docs * 75 < 1 << 63:
        return 25 + 75 * sizes * table.docs // max(table.terms, 1)
    return np.array([25 + 75 * int(n) * table.docs // table.terms for n in sizes], np.int64)


class _Best:
    """The best documents found so far for one query: highest score, then smallest id (null last)."""

    def __init__(self, hits: int):
        self.hits, self.rows, self.least = hits, [], 0

    def add(self, scores: np.ndarray, ids: list) -> None:
        self.rows += [(-score, doc is None, doc or 0) for score, doc in zip(scores.tolist(), ids) if score > 0]
        if len(self.rows) >= self.hits:
            self.rows = sorted(self.rows)[:self.hits]
            self.least = -self.rows[-1][0]


def _search(queries: list[Query], best: list[_Best], ids: list, table: TermTable,
            doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
    """Updates ``best`` with a run of documents, given as (document, term, impact) entries."""
    squares = np.bincount(doc, table.weights[term] * impact.astype(float) ** 2, minlength=len(ids))
    order = np.argsort(-squares, kind="stable")
    order = order[:int((squares > 0).sum())]
    rank = np.full(len(ids), -1)
    rank[order] = np.arange(len(order))
    bucket = np.where(rank[doc] >= 0, rank[doc] // BUCKET_DOCS, len(order))
    by_bucket = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[by_bucket], np.arange(-(-len(order) // BUCKET_DOCS) + 1))
    row_of = np.zeros(len(table.hashes), np.int64)
    open_queries = range(len(queries))
    lengths = [math.sqrt((table.weights[q.terms] * q.repeats.astype(float) ** 2).sum()) for q in queries]
    for number, (start, end) in enumerate(zip(bounds, bounds[1:])):
        members = order[number * BUCKET_DOCS:(number + 1) * BUCKET_DOCS]
        longest = math.sqrt(squares[members[0]]) * SLACK
        open_queries = [n for n in open_queries if lengths[n] * longest >= best[n].least]
        if not open_queries:
            return
        entries = by_bucket[start:end]
        present, rows = np.unique(term[entries], return_inverse=True)
        impacts = np.zeros((len(present) + 1, len(members)), np.int64)  # the last row stays empty
        impacts[rows, rank[doc[entries]] % BUCKET_DOCS] = impact[entries]
        row_of[:] = len(present)
        row_of[present] = np.arange(len(present))
        for n in open_queries:
            query = queries[n]
            weights = table.weights[query.terms] * query.repeats
            places = row_of[query.terms]
            chosen = np.arange(len(members))
            if best[n].least:
                heavy = slice(0, HEAVY_TERMS)  # terms are in order of falling weight
                part = impacts[places[heavy]]
                scored = weights[heavy] @ part
                left = squares[members] - table.weights[query.terms[heavy]] @ part.astype(float) ** 2
                rest = math.sqrt((weights[HEAVY_TERMS:] * query.repeats[HEAVY_TERMS:]).sum())
                most = scored + rest * np.sqrt(np.maximum(left, 0) + squares[members] * 1e-9)
                chosen = np.flatnonzero(most * SLACK >= best[n].least)
            if len(chosen):
                scores = weights @ impacts[places][:, chosen]
                good = np.flatnonzero(scores >= max(best[n].least, 1))
                if len(good):
                    best[n].add(scores[good], [ids[m] for m in members[chosen[good]]])


def _hits(docs: DataFrame, queries: list[Query], table: TermTable, hits: int) -> DataFrame:
    """Each task's best documents per query: ``query`` (its number), ``doc_id`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast((
        [(query.terms, query.repeats) for query in queries],
        (table.hashes, table.weights, table.docs, table.terms)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, table = [Query(*query) for query in shared.value[0]], TermTable(*shared.value[1])
        best = [_Best(hits) for _ in queries]
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            held, entries = [], 0
            for first, sizes, doc, term, repeats in _known_terms(batch.column("text"), table.hashes):
                impact = 10**9 * repeats // (1000 * repeats + 8 * _length_terms(sizes, table)[doc])
                held.append((doc + first, term, impact))
                entries += len(doc)
                if entries > RUN_ENTRIES:
                    _search(queries, best, ids, table, *map(np.concatenate, zip(*held)))
                    held, entries = [], 0
            if held:
                _search(queries, best, ids, table, *map(np.concatenate, zip(*held)))
        rows = [(n, None if no_id else doc, -score)
                for n, found in enumerate(best) for score, no_id, doc in sorted(found.rows)[:hits]]
        for start in range(0, len(rows), 10_000):
            columns = zip(*rows[start:start + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["query", "doc_id", "score"])

    return docs.mapInArrow(search, "query long, doc_id long, score long")


def _query_vectors(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The sorted hashes of all terms in ``texts``, and hashes and occurrences of each text's terms."""
    vectors = []
    for words in hashed_words(texts, fold_case=True, separators=TERM_SEPARATORS):
        vectors += [np.unique(words.hashes[a:b], return_counts=True)
                    for a, b in zip(words.offsets, words.offsets[1:])]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(v[0] for v in vectors)])), vectors


def ranked_search(docs: DataFrame, items: DataFrame, hits: int = HITS) -> DataFrame:
    """The ``hits`` best documents of ``docs`` for each of the ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns ``item_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``. Rare terms weigh more, repeats of a term in a document
    add less and less, and long documents are damped. Equal scores rank by ascending ``doc_id``, null
    last. Documents without any of an item's terms are left out, so an item without terms has no rows,
    and null texts have no terms. Each row of ``docs`` is a document of its own. Copies of an item count
    once; different texts under one ``item_id`` are one item with the terms of all.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = (items.select("item_id", "text").distinct().groupBy("item_id")
             .agg(F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        vocabulary, vectors = _query_vectors(chosen["text"])
        table = term_table(docs, vocabulary)
        queries = []
        for hashes, repeats in vectors:
            terms = np.searchsorted(vocabulary, hashes)
            order = np.argsort(-table.weights[terms] * repeats**2, kind="stable")
            queries.append(Query(terms[order], repeats[order]))
        names = docs.sparkSession.createDataFrame(
            pa.table({"query": pa.array(np.arange(len(queries))), "item_id": chosen["item_id"]}))
        found.append(top_k_per_group(_hits(docs, queries, table, hits), ["query"],
                                     [F.desc("score"), F.asc_nulls_last("doc_id")], hits)
                     .join(F.broadcast(names), "query"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def run_benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best ``documents`` in ``folder`` for each item of its ``benchmark``."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
