"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until the pieces are short, the pieces are encoded on their own, and neighbours are
joined pairwise up the tree. A join encodes a window around the seam anew and widens it until the
tokens outside can no longer change, so the result equals encoding the whole text at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.arrow_groups import small_slices
from logweave.sources.files import read_table

# Splits a text into the stretches that are encoded separately; belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

LEAF_CHARS = 2048

# A split always falls between a character that is no white space and a space or line feed.
_CUT = regex.compile(r"\S(?=[ \n])")


def load_ranks(path: str) -> dict[bytes, int]:
    """Reads a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encodes and decodes with one vocabulary; build it once per task."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = np.zeros(max(self.tokens) + 1, np.int64)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})

    def _leaf(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``."""
        if len(text) <= LEAF_CHARS:
            return self._leaf(text)
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, low: int, high: int) -> np.ndarray:
        """Joins the encodings of both halves of ``text[low:high]``.

        The window around the seam grows to the nearest cuts where every split ends, whatever
        surrounds them. The split pattern never looks back, so all tokens outside are final. Where
        the cuts lie far apart (a text without white space), the halves are taken at the cuts.
        """
        if high - low <= LEAF_CHARS:
            return self._leaf(text[low:high])
        middle = (low + high) // 2
        a, b = _cut_before(text, low, middle), _cut_after(text, middle, high)
        if b - a > LEAF_CHARS:
            return np.concatenate([self._encode(text, low, a), self._leaf(text[a:b]),
                                   self._encode(text, b, high)])
        left, right = self._encode(text, low, middle), self._encode(text, middle, high)
        return np.concatenate([
            left[:len(left) - self._covering(left[::-1], text[a:middle])],
            self._leaf(text[a:b]),
            right[self._covering(right, text[middle:b]):]])

    def _covering(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ``ids`` make up the bytes of ``text``."""
        size = len(text.encode())
        done = count = 0
        while done < size:
            some = np.cumsum(self.lengths[ids[count:count + 64]])
            step = min(int(np.searchsorted(some, size - done)) + 1, len(some))
            done += int(some[step - 1])
            count += step
        return count

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of ``ids``, concatenated up the tree."""
        if len(ids) <= LEAF_CHARS:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _cut_before(text: str, low: int, middle: int) -> int:
    """The last safe cut within a growing window before ``middle``, or ``low``."""
    size = 64
    while True:
        start = max(low, middle - size)
        found = None
        for found in _CUT.finditer(text, start, middle):
            pass
        if found:
            return found.end()
        if start == low:
            return low
        size *= 4


def _cut_after(text: str, middle: int, high: int) -> int:
    """The first safe cut after ``middle``, or ``high``."""
    found = _CUT.search(text, middle, high)
    return found.end() if found else high


def encoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[str], Column]:
    """Column function from a text to its token ids (``array<int>``); null counts as empty.

    The vocabulary is broadcast: its size is that of the rank file, whatever the data.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(shared.value)
        for texts in small_slices(batches):
            ids = [pairs.encode(text.as_py() or "") for text in texts]
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(flat.astype(np.int32)))

    return encode


def decoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[str], Column]:
    """Column function from token ids to the bytes they stand for; null counts as empty."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(shared.value)
        for lists in small_slices(batches):
            yield pa.array([pairs.decode(ids.values.to_numpy(zero_copy_only=False))
                            if ids.is_valid else b"" for ids in lists], pa.binary())

    return decode


def tokenize(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``ids``, the token ids of the whole ``text``. Null and empty texts have none.

    Other columns are kept; an ``ids`` column that is already there is replaced.
    """
    return docs.withColumn("ids", encoder(docs.sparkSession, ranks)("text"))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Digests of the token ids of each text, and of the text decoded from them.

    Equal ``decoded_sha256`` and text digests show that the encoding is lossless. One row per input
    row, also for null texts, which count as empty.
    """
    encoded = tokenize(docs.select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoder(docs.sparkSession, ranks)("ids"), 256).alias("decoded_sha256"))


def default_ranks_path() -> str:
    """The 50,000-token rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_token_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token digests of the ``documents`` in ``folder``."""
    ranks = load_ranks(ranks_path or default_ranks_path())
    return token_digests(read_table(spark, folder, "documents"), ranks)
