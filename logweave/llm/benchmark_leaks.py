"""Finding passages of benchmark items in documents.

Windows as long as an item are fingerprinted with SimHash. An index over blocks of the fingerprint
returns every item within a Hamming radius, and the weighted similarity of the five-word shingles
decides. Only windows with enough shingles of any item can pass that last test, so no others are
fingerprinted. A document that is shorter than an item is compared with it as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.word_hashes import hashed_words, mix, window_hashes, window_texts
from logweave.sources.files import read_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8

FINGERPRINT_BYTES = 16
# Two fingerprints that differ in at most 31 bits have a byte that differs in at most one.
RADIUS = 2 * FINGERPRINT_BYTES - 1

# So many items are broadcast at once; more take further passes over the documents.
ITEMS_PER_PASS = 5_000

LEAKS = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def _bit_votes(shingles: np.ndarray) -> np.ndarray:
    """For every shingle hash a vote of +1 or -1 on each bit of the fingerprint."""
    halves = np.stack([mix(shingles), mix(shingles ^ np.uint64(0x5851F42D4C957F2D))], axis=1)
    bits = np.unpackbits(np.ascontiguousarray(halves).view(np.uint8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=-1)


class ItemIndex:
    """Benchmark items by length and by the bytes of their fingerprints."""

    def __init__(self, ids: list[int], texts: pa.Array):
        self.ids, self.shingles = ids, []
        self.by_length = defaultdict(list)
        self.prints = np.zeros((len(ids), FINGERPRINT_BYTES), np.uint8)
        near = defaultdict(list)
        for words in hashed_words(texts, fold_case=True):
            for item, (a, b) in enumerate(zip(words.offsets, words.offsets[1:]), words.first):
                size = min(SHINGLE_WORDS, b - a)
                shingles = window_hashes(words.hashes[a:b], size) if size else np.zeros(0, np.uint64)
                self.shingles.append(np.sort(shingles))
                if size:
                    self.by_length[int(b - a)].append(item)
                    self.prints[item] = _fingerprints(_bit_votes(shingles).sum(0))
                    for block, value in enumerate(self.prints[item].tolist()):
                        for other in (value, *(value ^ 1 << bit for bit in range(8))):
                            near[int(b - a), block, other].append(item)
        self.near = {key: np.array(items) for key, items in near.items()}
        self.known_of = {length: np.unique(np.concatenate([self.shingles[i] for i in items]))
                         for length, items in self.by_length.items()}
        full = [known for length, known in self.known_of.items() if length >= SHINGLE_WORDS]
        self.known = np.unique(np.concatenate(full)) if full else np.zeros(0, np.uint64)
        # All distinct shingles of every item, sorted, and the item that each belongs to.
        distinct = [np.unique(shingles) for shingles in self.shingles]
        listed = np.concatenate([np.zeros(0, np.uint64), *distinct])
        order = np.argsort(listed, kind="stable")
        self.listed = listed[order]
        self.owners = np.repeat(np.arange(len(ids)), [len(shingles) for shingles in distinct])[order]
        self.sizes = np.array([len(shingles) for shingles in self.shingles], np.int64)

    def within_radius(self, length: int, fingerprint: np.ndarray) -> np.ndarray:
        """All items of ``length`` words whose fingerprint differs in at most ``RADIUS`` bits."""
        found = [self.near[key] for block, value in enumerate(fingerprint.tolist())
                 if (key := (length, block, value)) in self.near]
        if not found:
            return np.zeros(0, np.int64)
        items = np.unique(np.concatenate(found))
        return items[np.bitwise_count(self.prints[items] ^ fingerprint).sum(1) <= RADIUS]

    def longer_items(self, shingles: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items with more shingles than a whole document that are similar to it all the same."""
        values, weights = np.unique(shingles, return_counts=True)
        low = np.searchsorted(self.listed, values)
        counts = np.searchsorted(self.listed, values, "right") - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        most_shared = np.bincount(self.owners[at], np.repeat(weights, counts), len(self.ids))
        for item in np.flatnonzero((self.sizes > len(shingles))
                                   & (most_shared >= LEAST_SIMILARITY * self.sizes)).tolist():
            alike = weighted_similarity(np.sort(shingles), self.shingles[item])
            if alike >= LEAST_SIMILARITY:
                yield item, alike

    def leaks_of(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Item, first word, words and similarity of the passages in one document."""
        long_shingles = window_hashes(hashes, SHINGLE_WORDS)
        hits = np.flatnonzero(_among(long_shingles, self.known))
        if len(hits) and len(hits) >= LEAST_SIMILARITY * (len(long_shingles) + 1):
            for item, alike in self.longer_items(long_shingles):
                yield item, 0, len(hashes), alike
        for length, known in self.known_of.items():
            if length > len(hashes):
                continue
            size = min(SHINGLE_WORDS, length)
            per_window = length - size + 1
            if size == SHINGLE_WORDS:
                own = hits[_among(long_shingles[hits], known)]
                if len(own) < LEAST_SIMILARITY * per_window:
                    continue
                shingles = long_shingles
            else:
                shingles = window_hashes(hashes, size)
                own = np.flatnonzero(_among(shingles, known))
            # Windows of which enough shingles occur in some item of this length.
            count = np.zeros(len(shingles) + 1, np.int64)
            count[own + 1] = 1
            count = np.cumsum(count)
            starts = np.flatnonzero(
                count[per_window:] - count[:-per_window] >= LEAST_SIMILARITY * per_window)
            passed = []
            for start in starts.tolist():
                window = shingles[start:start + per_window]
                for item in self.within_radius(length, _fingerprints(_bit_votes(window).sum(0))):
                    alike = weighted_similarity(np.sort(window), self.shingles[item])
                    if alike >= LEAST_SIMILARITY:
                        passed.append((-alike, start, int(item)))
            taken = defaultdict(list)
            for alike, start, item in sorted(passed):
                if all(abs(start - other) >= length for other in taken[item]):
                    taken[item].append(start)
                    yield item, start, length, -alike


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted lists; a shingle weighs as often as it occurs."""
    values, weights = np.unique(a, return_counts=True)
    others, other_weights = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    shared = int(np.minimum(weights[i], other_weights[j]).sum())
    return shared / (len(a) + len(b) - shared)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that repeat an item (``item_id``, ``text``).

    A passage has as many words as the item, or is the whole document if that is shorter, and has a
    similarity of at least 0.8, A-Z counting like a-z. One row per passage; of passages of one item that overlap, the most similar is reported,
    and the first of equals. Null and empty texts, on either side, match nothing. An item with
    fewer than five words is one shingle and must occur as it is.
    """
    spark = docs.sparkSession
    items = items.where("text is not null").select(F.col("item_id").cast("long"), "text")
    passes = -(-items.count() // ITEMS_PER_PASS)
    found = spark.createDataFrame([], LEAKS)
    for number in range(passes):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number
        found = found.unionAll(_leaks_of_items(docs, items.where(own)))
    return found


def _leaks_of_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    table = items.toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (table["item_id"].to_pylist(), table["text"].to_pylist()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = shared.value
        leaks = ItemIndex(ids, pa.array(texts, pa.string()))
        short = any(length < SHINGLE_WORDS for length in leaks.by_length)
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for words in hashed_words(batch.column("text"), fold_case=True):
                if short:
                    texts = np.flatnonzero(np.diff(words.offsets))
                else:
                    starts, of = window_texts(words.offsets, SHINGLE_WORDS)
                    known = _among(window_hashes(words.hashes, SHINGLE_WORDS)[starts], leaks.known)
                    texts = np.unique(of[known])
                for text in texts.tolist():
                    hashes = words.hashes[words.offsets[text]:words.offsets[text + 1]]
                    doc = ids[words.first + text].as_py()
                    rows += [(doc, leaks.ids[item], *rest) for item, *rest in leaks.leaks_of(hashes)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows), [pa.int64()] * 4 + [pa.float64()])],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, LEAKS)


def without_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that hold no passage of an item.

    ``key`` names a column of whole numbers that tells the rows apart; where it is null, a row is kept.
    """
    leaked = find_leaks(docs.select(F.col(key).alias("doc_id"), "text"), items)
    return (docs.join(leaked.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti")
            .select(docs.columns))


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``benchmark`` items in the ``documents`` of ``folder``."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
