"""Removing passages that already occur in an earlier document.

A passage is any run of at least 13 words. Every 13-word window belongs to the first document (the
one with the smallest id) in which it starts, and is removed everywhere else.

Most windows occur once, so the windows are not compared straight away. Each window has an anchor,
the five-word sequence in it with the smallest hash. Windows with the same words have the same
anchor, and neighbouring windows mostly share theirs, so a cheap count of anchors leaves only the
few windows that can repeat at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.word_hashes import HashedWords, hashed_words, window_hashes, window_texts
from logweave.sources.files import read_table

WINDOW_WORDS = 13
ANCHOR_WORDS = 5

# Anchors that occur in several documents are marked in a bit table of fixed size (16 MB). Anchors
# with equal numbers, or in the same slot, only cause needless comparisons.
ANCHOR_BITS = 31
SLOTS = 1 << 27


def _anchors(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Number of the anchor of every window, and the text that each window belongs to."""
    starts, texts = window_texts(words.offsets, WINDOW_WORDS)
    least = window_hashes(words.hashes, ANCHOR_WORDS)
    for step in (1, 2, 4, 1):  # minimum over 2, 4, 8 and at last 9 sequences
        least = np.minimum(least[:-step], least[step:])
    numbers = (least & np.uint64((1 << ANCHOR_BITS) - 1)).astype(np.int64)
    return numbers[starts] if len(starts) else np.zeros(0, np.int64), texts


def _shared_slots(docs: DataFrame) -> np.ndarray:
    """Bit table of the anchors that occur in more than one document."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for words in hashed_words(batch.column("text")):
                own, texts = _anchors(words)
                new = np.ones(len(own), bool)
                new[1:] = (own[1:] != own[:-1]) | (texts[1:] != texts[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[new].astype(np.int32)), pa.array(ids[words.first + texts[new]])],
                    ["anchor", "doc_id"])

    shared = (docs.mapInArrow(anchors, "anchor int, doc_id long").groupBy("anchor")
              .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select((F.col("anchor") % SLOTS).alias("slot")))
    words = (shared.groupBy(F.expr("slot div 64").cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, slot % 64))").alias("bits")).toArrow())
    table = np.zeros(SLOTS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def _candidate_windows(docs: DataFrame, shared_slots: np.ndarray) -> DataFrame:
    """Hashes of the windows whose anchor occurs in several documents."""
    shared = docs.sparkSession.sparkContext.broadcast(shared_slots)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for words in hashed_words(batch.column("text")):
                own, texts = _anchors(words)
                slots = own % SLOTS
                chosen = np.flatnonzero(table[slots >> 6] >> (slots & 63) & 1)
                if len(chosen):
                    starts, _ = window_texts(words.offsets, WINDOW_WORDS)
                    hashes = window_hashes(words.hashes, WINDOW_WORDS)[starts[chosen]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.view(np.int64)), pa.array(ids[words.first + texts[chosen]])],
                        ["window", "doc_id"])

    return docs.mapInArrow(windows, "window long, doc_id long")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """For each document the hashes of its windows that also start in a document with a smaller id.

    Counts are gathered per window before the windows are joined with them, so a window that occurs
    in very many documents is no burden for a single task.
    """
    windows = _candidate_windows(docs, _shared_slots(docs))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"))
    return (windows.join(first, "window").where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set("window").alias("windows")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` without the words of passages that occur in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words
    left, joined by one space. Windows are judged on the input, not on what is left of it. Null
    texts have no words. Texts under 13 words and rows without ``doc_id`` are kept whole; rows that
    repeat a ``doc_id`` belong to one document and do not count as copies of each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    repeated = repeated_windows(docs.where("doc_id is not null and text is not null"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, counts, removed, texts = batch.column("windows"), [], [], []
            for words in hashed_words(batch.column("text")):
                for text, (a, b) in enumerate(zip(words.offsets, words.offsets[1:]), words.first):
                    kept = np.ones(b - a, bool)
                    if lists[text].is_valid:
                        hashes = window_hashes(words.hashes[a:b], WINDOW_WORDS)
                        known = lists[text].values.to_numpy().view(np.uint64)
                        for start in np.flatnonzero(np.isin(hashes, known)).tolist():
                            kept[start:start + WINDOW_WORDS] = False
                    own = (words.data[words.starts[a]:words.ends[b - 1]].tobytes().split()
                           if b > a else [])
                    counts.append(len(own))
                    removed.append(int(b - a - kept.sum()))
                    texts.append(b" ".join(compress(own, kept)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    return docs.join(repeated, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")


def run_documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of each of the ``documents`` in ``folder``."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
