"""Near-duplicate documents by MinHash.

Every text is a set of word shingles. Many universal hash functions are minimised over the set, and
texts that agree on all minima of some band become candidates. Candidates whose signatures agree
often enough are compared on their full sets, and the links found are joined into components.

Texts with the same set are treated as one from the start, however many copies there are. Candidate
groups are split into pieces of bounded size, and every two pieces of a group meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.arrow_groups import arrow_groups
from logweave.llm.components import connected_components
from logweave.llm.word_hashes import HashedWords, hashed_words, mix, window_hashes, window_texts
from logweave.operators.materialize import checkpointed
from logweave.sources.files import read_table

LEAST_PERCENT = 80

# A pair at exactly the least similarity shares no band with a probability of 1 in 200,000.
BANDS, BAND_ROWS = 40, 6
HASHES = BANDS * BAND_ROWS
# Signatures of such a pair agree on less than 68% of the hashes in 1 case of 100,000.
LEAST_AGREEING = round(0.68 * HASHES)

# At most twice as many texts of one candidate group meet in one task.
PIECE_TEXTS = 500

SIGNATURES = "doc_id long, n_shingles long, set_low long, set_high long, signature binary"


def shingle_sets(words: HashedWords, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and the bounds of the texts in them.

    A text with fewer than ``size`` words has one shingle, the whole sequence; one without words has
    none.
    """
    counts = np.diff(words.offsets)
    starts, texts = window_texts(words.offsets, size)
    shingles = window_hashes(words.hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [window_hashes(words.hashes[words.offsets[t]:words.offsets[t + 1]], int(counts[t]))[0]
             ^ np.uint64(counts[t]) for t in short]
    shingles = np.concatenate([shingles, np.array(whole, np.uint64)])
    texts = np.concatenate([texts, short])
    order = np.lexsort((shingles, texts))
    shingles, texts = shingles[order], texts[order]
    new = np.ones(len(texts), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (texts[1:] != texts[:-1])
    return shingles[new], np.searchsorted(texts[new], np.arange(len(counts) + 1))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Size, checksum and MinHash signature of the shingle set of every row of ``docs``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(20)
        factors = draw.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
        terms = draw.integers(0, 1 << 63, HASHES, np.uint64)
        for batch in batches:
            for words in hashed_words(batch.column("text"), fold_case=True):
                shingles, bounds = shingle_sets(words, shingle_words)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                minima = np.zeros((len(sizes), HASHES), np.uint16)
                sums = np.zeros((2, len(sizes)), np.uint64)
                if len(filled):
                    starts = bounds[filled]
                    for k in range(HASHES):
                        least = np.minimum.reduceat(shingles * factors[k] + terms[k], starts)
                        minima[filled, k] = least >> np.uint64(20) & np.uint64(0xFFFF)
                    sums[0, filled] = np.add.reduceat(mix(shingles), starts)
                    sums[1, filled] = np.add.reduceat(mix(shingles + np.uint64(1)), starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.first, len(sizes)), pa.array(sizes),
                     *(pa.array(part.view(np.int64)) for part in sums),
                     pa.array([row.tobytes() for row in minima], pa.binary())],
                    ["doc_id", "n_shingles", "set_low", "set_high", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNATURES)


def _band_keys(sets: DataFrame) -> DataFrame:
    """A row per text and band; texts with equal minima in a band have equal keys."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            minima = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
            bands = minima.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            key = np.zeros(bands.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(BAND_ROWS):
                key = mix(key ^ bands[:, :, row])
            for band in range(BANDS):
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(key[:, band].view(np.int64)),
                     pa.array(np.full(len(ids), band, np.int32))], ["doc_id", "key", "band"])

    return sets.select("doc_id", "signature").mapInArrow(keys, "doc_id long, key long, band int")


def _in_pieces(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deals the texts of each candidate group to tasks in which every two of its pieces meet.

    ``task`` numbers the meeting.
    """
    pieces = F.ceil(F.col("size") / PIECE_TEXTS).cast("int")
    piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("int")
    return (members.join(sizes.withColumn("pieces", pieces), "key")
            .withColumn("piece", piece)
            .withColumn("other", F.explode(F.expr("sequence(0, pieces - 1)")))
            .withColumn("task", F.xxhash64("key", F.least("piece", "other"),
                                           F.greatest("piece", "other")))
            .select("task", "doc_id", "band", "piece"))


def _likely_pairs(members: DataFrame) -> DataFrame:
    """Texts of each task that have a partner with a similar signature there.

    A pair that agrees on several bands counts only in the first of them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in arrow_groups(batches, "task"):
            minima = np.frombuffer(b"".join(group["signature"].to_pylist()),
                                   np.uint16).reshape(-1, HASHES)
            band, piece = group["band"][0].as_py(), group["piece"].to_numpy()
            mixed = piece.min() != piece.max()
            likely = np.zeros(len(minima), bool)
            for i in range(len(minima) - 1):
                equal = minima[i + 1:] == minima[i]
                near = np.flatnonzero(equal.sum(1) >= LEAST_AGREEING)
                if mixed:
                    near = near[piece[i + 1:][near] != piece[i]]
                if len(near):
                    shared = equal[near].reshape(-1, BANDS, BAND_ROWS).all(2)
                    near = near[shared.argmax(1) == band]
                    likely[i] |= len(near) > 0
                    likely[near + i + 1] = True
            if likely.any():
                yield from group.select(["task", "doc_id"]).filter(pa.array(likely)).to_batches()

    return members.mapInArrow(compare, "task long, doc_id long")


def _links(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Links between the texts of each task, confirmed on the full shingle sets.

    A text is compared with all others at once, except those it is already connected with, so a
    task returns fewer links than it has texts.
    """

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in arrow_groups(batches, "task"):
            ids, found = group["doc_id"].to_numpy(), []
            parts = [shingle_sets(words, shingle_words)
                     for words in hashed_words(group["text"].combine_chunks(), fold_case=True)]
            sizes = np.concatenate([np.diff(bounds) for _, bounds in parts])
            _, numbers = np.unique(np.concatenate([part for part, _ in parts]), return_inverse=True)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            marks, component = np.zeros(numbers.max() + 1, bool), np.arange(len(ids))
            for i in range(len(ids) - 1):
                if (component[i + 1:] == component[i]).all():
                    continue
                own = numbers[bounds[i]:bounds[i + 1]]
                marks[own] = True
                shared = np.concatenate([[0], np.cumsum(marks[numbers[bounds[i + 1]:]])])
                marks[own] = False
                both = np.diff(shared[bounds[i + 1:] - bounds[i + 1]])
                either = sizes[i] + sizes[i + 1:] - both
                near = (both > 0) & (100 * both >= LEAST_PERCENT * either)
                for j in np.flatnonzero(near) + i + 1:
                    if component[j] != component[i]:
                        component[component == component[j]] = component[i]
                        found.append((ids[i], ids[j]))
            if found:
                a, b = np.array(found, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return texts.mapInArrow(confirm, "a long, b long")


def _by_task(rows: DataFrame) -> DataFrame:
    return rows.repartition("task").sortWithinPartitions("task")


def near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Component of near-duplicate texts that each row of ``docs`` belongs to.

    A text is the set of its shingles of ``shingle_words`` words, A-Z counting like a-z; a shorter
    text is one shingle. Two texts are linked if their sets have a Jaccard similarity of at least
    0.8. Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links lead to) and ``kept`` (whether that is the row's own). Null texts and
    texts without words are linked with nothing. Rows that repeat a ``doc_id`` count as one
    document. A null ``doc_id`` joins the component of an equal set if there is one.
    """
    signed = checkpointed(signatures(docs, shingle_words))
    same_set = ["n_shingles", "set_low", "set_high"]
    sets = checkpointed(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    keys = _band_keys(sets)
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = _in_pieces(keys, sizes).join(sets.select("doc_id", "signature"), "doc_id")
    likely = checkpointed(_likely_pairs(_by_task(members)))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(likely, "doc_id")
    components = connected_components(_links(_by_task(texts), shingle_words))
    found = (sets.join(components, sets["doc_id"] == components["node"], "left")
             .select(*same_set, F.coalesce("component", "doc_id").alias("component_id")))
    return (signed.drop("signature").join(found, same_set, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents`` in ``folder``, on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)
