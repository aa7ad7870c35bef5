"""Telling the language of a text by n-gram filters.

Each language has a Bloom filter of its n-grams. The filters are stored bit-sliced: one table whose
slots hold a bit per language, so a single lookup tells all languages that have an n-gram (one lookup for
each 64 languages). The
n-grams found are counted per language, the counts are corrected for false positives, and the
language with the highest count is the answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.arrow_groups import small_slices
from logweave.llm.samples import bounded_sample
from logweave.llm.word_hashes import PIECE_BYTES, mix, string_bytes
from logweave.sources.files import read_table

UNKNOWN = "und"
SLOT_BITS = 20
PROBES = 3
LANGUAGES_A_SLOT = 64

# Filters are fitted on about this many labelled texts.
FIT_ROWS = 20_000
# An n-gram belongs to a language if it is at least this frequent there, in proportion to the
# language where it is most frequent.
LEAST_SHARE = 0.25
LEAST_COUNT = 3


@dataclass
class LanguageFilters:
    """``slots[j]`` holds bit k for ``languages[64 * j + k]``; ``false_rates`` are the shares of n-grams
    that each filter reports wrongly."""

    languages: list[str]
    slots: np.ndarray
    false_rates: np.ndarray


def _folded_bytes() -> np.ndarray:
    """Lower case for A-Z; a space for every other ASCII character that is no letter."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] = table[97:123]
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


def ngram_codes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """4-byte n-grams of ``texts``, a bounded piece of whole texts at a time: the number of the
    first text, all n-grams, and the bounds of each text in them. Letters outside ASCII take more
    than one byte. Ends of words count as a space; n-grams with two spaces in a row are left out."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    spaced = pc.binary_join_element_wise(space, texts.cast(pa.large_string()).fill_null(""), space,
                                         nothing)
    data, offsets = string_bytes(spaced)
    table, first = _folded_bytes(), 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        piece = table[data[offsets[first]:offsets[last]]]
        wide = piece.astype(np.uint32)
        codes = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
        double = (piece[:-1] == 32) & (piece[1:] == 32)
        kept = np.flatnonzero(~(double[:-2] | double[1:-1] | double[2:]))
        yield first, codes[kept], np.searchsorted(kept, offsets[first:last + 1] - offsets[first])
        first = last


def _slots_of(codes: np.ndarray) -> Iterator[np.ndarray]:
    spread = mix(codes.astype(np.uint64))
    for k in range(PROBES):
        yield ((spread >> np.uint64(k * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def fit_languages(labelled: DataFrame, key: str, rows: int = FIT_ROWS) -> LanguageFilters:
    """Fits filters on about ``rows`` rows with non-null ``text`` and ``lang``, chosen by ``key``.

    Only n-gram counts of that bounded sample reach the driver.
    """
    sample = bounded_sample(labelled.where("text is not null and lang is not null"), key, rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for first, codes, bounds in ngram_codes(batch.column("text")):
                texts = names[first:first + len(bounds) - 1]
                of = np.repeat(texts, np.diff(bounds))
                for lang in set(texts.tolist()):
                    grams, counts = np.unique(codes[of == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                         pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    counted = (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
               .where(F.col("n") >= LEAST_COUNT).toPandas())
    languages = sorted(counted["lang"].unique())
    slots = np.zeros((-(-len(languages) // LANGUAGES_A_SLOT), 1 << SLOT_BITS), np.uint64)
    share = counted["n"] / counted.groupby("lang")["n"].transform("sum")
    belongs = share >= LEAST_SHARE * share.groupby(counted["gram"]).transform("max")
    for k, lang in enumerate(languages):
        grams = counted["gram"][belongs & (counted["lang"] == lang)].to_numpy()
        table, bit = divmod(k, LANGUAGES_A_SLOT)
        for slot in _slots_of(grams):
            slots[table][slot] |= np.uint64(1 << bit)
    filled = [np.mean(slots[k // LANGUAGES_A_SLOT] >> np.uint64(k % LANGUAGES_A_SLOT) & np.uint64(1))
              for k in range(len(languages))]
    return LanguageFilters(languages, slots, np.array(filled) ** PROBES)


def language_of(spark: SparkSession, filters: LanguageFilters) -> Callable[[str], Column]:
    """Column function from a text to ``struct<lang, score>``.

    ``score`` is the share of the text's n-grams that the language has, after the correction. A
    null text, or one without n-grams, gets a null ``lang`` and score 0. Ties go to the language
    that comes first by name. The filters are broadcast: 8 MB for each 64 languages.
    """
    shared = spark.sparkContext.broadcast(
        (filters.languages, filters.slots, filters.false_rates))

    @F.arrow_udf("struct<lang:string,score:double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageFilters(*shared.value)
        names = np.array([*model.languages, None], object)
        for texts in small_slices(batches, 1_000):
            best, scores = np.full(len(texts), -1), np.zeros(len(texts))
            for first, codes, bounds in ngram_codes(texts):
                having = np.full((len(model.slots), len(codes)), np.iinfo(np.uint64).max, np.uint64)
                for slot in _slots_of(codes):
                    for found_by, table in zip(having, model.slots):
                        found_by &= table[slot]
                total = np.diff(bounds)
                shares = np.zeros((len(model.languages), len(total)))
                for k, false_rate in enumerate(model.false_rates):
                    found = np.zeros(len(codes) + 1, np.int64)
                    table, bit = divmod(k, LANGUAGES_A_SLOT)
                    np.cumsum(having[table] >> np.uint64(bit) & np.uint64(1), out=found[1:])
                    hits = found[bounds[1:]] - found[bounds[:-1]]
                    shares[k] = (hits / np.maximum(total, 1) - false_rate) / (1 - false_rate)
                some = slice(first, first + len(total))
                if len(shares):
                    best[some] = np.where(total > 0, shares.argmax(0), -1)
                    scores[some] = np.where(total > 0, shares.max(0).clip(0, 1), 0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(scores)],
                                             ["lang", "score"])

    return judge


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to every row, from ``text`` alone.

    ``lang_pred`` is ``und`` and the score 0 if the text is null or has no letter. Texts too short
    to tell get the first language by name, with score 0. Columns of these names are replaced.
    """
    judge = language_of(docs.sparkSession, filters)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    fallback = F.lit((filters.languages or [UNKNOWN])[0])
    return (docs.withColumn("lang_pred", judge("text"))
            .withColumn("score", F.when(lettered, F.col("lang_pred.score")).otherwise(0.0))
            .withColumn("lang_pred", F.when(lettered, F.coalesce("lang_pred.lang", fallback))
                        .otherwise(UNKNOWN)))


def held_out(key: str) -> Column:
    """Whether a row is kept from fitting: a quarter of all rows, by a checksum of ``key``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of ``documents`` in ``folder``, learned from the labelled rows that
    are not held out."""
    docs = read_table(spark, folder, "documents")
    filters = fit_languages(docs.where(~held_out("doc_id")).select("doc_id", "text", "lang"), "doc_id")
    return (with_language(docs.select("doc_id", "text"), filters)
            .select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"))
