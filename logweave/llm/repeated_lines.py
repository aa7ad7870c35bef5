"""Removing lines that occur in many documents, such as menus, notices and licence texts.

Only hashes of lines move between tasks. They are range partitioned and sorted by hash, then document
(largest id first), then place, so one pass over a partition sees each line's first holder before the
others. A line that fills whole partitions is no burden, as its rows are split like any others; what such a
line needs to know about its other parts is a few numbers a partition. The result is a compressed bitmap
of the lines to keep for each document that loses any, and the texts are cut only when they are needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.word_hashes import PIECE_BYTES, SEPARATORS, ByteHasher, string_bytes
from logweave.operators.materialize import checkpointed
from logweave.sources.files import read_table

MIN_CHARS = 20
MIN_DOCS = 3

LINE_END = 10


def line_keys(texts: pa.Array, min_chars: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place in the text and hash of all lines of at least ``min_chars`` characters, a bounded piece
    of whole texts at a time. Blanks at both ends and the case of A-Z do not count."""
    data, offsets = string_bytes(texts)
    blank = np.zeros(256, bool)
    blank[list(SEPARATORS)] = True
    hasher = ByteHasher(fold_case=True)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        piece = data[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        ends = np.flatnonzero(piece == LINE_END)
        counts = np.diff(np.searchsorted(ends, bounds)) + 1
        text = np.repeat(np.arange(last - first), counts)
        place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.sort(np.concatenate([bounds[:-1], ends + 1]))
        stops = np.sort(np.concatenate([ends, bounds[1:]]))
        solid = np.flatnonzero(~blank[piece])
        left, right = np.searchsorted(solid, starts), np.searchsorted(solid, stops) - 1
        full = np.flatnonzero(left <= right)
        starts, stops = solid[left[full]], solid[right[full]] + 1
        chars = np.concatenate([[0], np.cumsum((piece & 0xC0) != 0x80)])
        long = chars[stops] - chars[starts] >= min_chars
        yield (first + text[full[long]], place[full[long]],
               hasher.hashes(piece, starts[long], stops[long]))
        first = last


def _sorted_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Long lines as (line, doc_id, place), range partitioned and sorted by line, falling id and place.
    The upper half of ``place`` tells texts under one ``doc_id`` apart."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            versions = batch.column("version").to_numpy().astype(np.int64) << 32
            for text, place, line in line_keys(batch.column("text"), min_chars):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(line.view(np.int64)), pa.array(ids[text]), pa.array(versions[text] + place)],
                    ["line", "doc_id", "place"])

    order = [F.col("line"), F.desc("doc_id"), F.col("place")]
    return (docs.mapInArrow(lines, "line long, doc_id long, place long")
            .repartitionByRange(*order).sortWithinPartitions(*order))


def _judge(lines: DataFrame, min_docs: int) -> DataFrame:
    """One pass over sorted lines. Returns the lines to drop with a null ``line``, and all rows of a
    partition's first and last line as they are, since other partitions may hold more of these."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)  # rows of the last line, while its number of documents is open
        edge = None                        # the partition's first line

        def rows(part: np.ndarray, open_line: bool) -> pa.RecordBatch:
            line = pa.array(part[0]) if open_line else pa.nulls(part.shape[1], pa.int64())
            return pa.RecordBatch.from_arrays([line, pa.array(part[1]), pa.array(part[2])],
                                              ["line", "doc_id", "place"])

        def dropped(part: np.ndarray) -> np.ndarray:
            line, doc, _ = part
            new_line = np.append(True, line[1:] != line[:-1])
            new_doc = new_line | np.append(True, doc[1:] != doc[:-1])
            group = np.cumsum(new_line) - 1
            docs = np.bincount(group, new_doc)
            top = doc[np.flatnonzero(new_line)]
            return part[:, (docs[group] >= min_docs) & (doc != top[group])]

        for batch in batches:
            part = np.stack([batch.column(n).to_numpy() for n in range(3)])
            if not part.shape[1]:
                continue
            edge = part[0, 0] if edge is None else edge
            first = np.searchsorted(part[0], edge, "right")
            if first:
                yield rows(part[:, :first], True)
            part = np.concatenate([held, part[:, first:]], axis=1)
            last = np.searchsorted(part[0], part[0, -1]) if part.shape[1] else 0
            yield rows(dropped(part[:, :last]), False) if last else rows(part[:, :0], False)
            held = part[:, last:]
        yield rows(held, True)

    return lines.mapInArrow(judge, "line long, doc_id long, place long")


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Which lines to keep of each document that loses any: ``doc_id``, ``version`` and ``keep``.

    ``keep`` is a compressed bitmap with one bit a line (see ``kept_lines``); lines beyond its end stay.
    ``version`` is the hash of the text, which tells texts under one ``doc_id`` apart.
    """
    judged = checkpointed(_judge(_sorted_lines(docs, min_chars), min_docs))
    edges = judged.where("line is not null")
    # At most two lines a partition, so this table can be sent to all tasks.
    common = (edges.select("line", "doc_id").distinct().groupBy("line")
              .agg(F.count("*").alias("docs"), F.max("doc_id").alias("top")).where(F.col("docs") >= min_docs))
    dropped = (judged.where("line is null").select("doc_id", "place").unionByName(
        edges.join(F.broadcast(common), "line").where("doc_id < top").select("doc_id", "place")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = []
            for places in batch.column("places"):
                gone = places.values.to_numpy()
                keep = np.ones((int(gone.max()) // 8 + 1) * 8, bool)
                keep[gone] = False
                bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"),
                                              pa.array(bitmaps, pa.binary())], ["doc_id", "version", "keep"])

    return (dropped.groupBy("doc_id", F.shiftright("place", 32).cast("int").alias("version"))
            .agg(F.collect_set(F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")).alias("places"))
            .mapInArrow(pack, "doc_id long, version int, keep binary"))


def kept_lines(lines: list[str], keep: bytes) -> list[str]:
    """The ``lines`` that a bitmap of ``keep_bitmaps`` keeps."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return [line for n, line in enumerate(lines) if n >= len(bits) or bits[n]]


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Texts of ``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines of fewer than ``min_chars`` characters always stay, and the document with the largest id keeps
    all its lines. Blanks at both ends of a line and the case of A-Z do not count in comparisons. Returns
    one row per input row: ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``. A null or empty text is one
    empty line. Rows without ``doc_id`` stay whole and do not count; rows that share a ``doc_id`` are one
    document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("version"))
    bitmaps = keep_bitmaps(docs.where("doc_id is not null and text is not null"), min_chars, min_docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, texts = [], [], []
            for text, keep in zip(batch.column("text"), batch.column("keep")):
                text = text.as_py() or ""
                counts.append(text.count("\n") + 1)
                if keep.is_valid:
                    lines = kept_lines(text.split("\n"), keep.as_py())
                    gone.append(counts[-1] - len(lines))
                    text = "\n".join(lines)
                else:
                    gone.append(0)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    return docs.join(bitmaps, ["doc_id", "version"], "left").mapInArrow(
        cut, "doc_id long, n_lines long, n_dropped long, text string")


def run_documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of what is left of each of the ``documents`` in ``folder``."""
    return without_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
