"""Formatting tables of conversations for training, and reading formatted conversations back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.chat_templates import Piece, compile_template, unescape

TURN_TEMPLATE = (
    "{% for message in messages %}"
    "<turn>{{ message.role | escape_line }}\n"
    "{% if message.role == 'assistant' %}"
    "{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}"
    "</turn>\n"
    "{% endfor %}")

_TURN = re.compile(r"<turn>([^\n]*)\n((?:[^\\<]|\\.)*+)</turn>\n", re.S)

PARTS = "conv_id long, part long, trained boolean, text string"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of about 1 MB of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row.get("text") or "")
        if size > 1 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """Formats each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns its text in parts: ``part`` numbers them in order, and ``trained`` tells whether a part
    lies within the template's generation markers. Null roles and texts are empty. Turns are taken
    in the order of ``turn`` (null first), then of role and text; repeated rows are repeated turns,
    and rows without ``conv_id`` form one conversation. A task reads its conversations turn by turn,
    so none has to fit in memory.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("trained", pa.bool_()),
                            ("text", pa.string())])

        def parts() -> Iterator[dict]:
            for conversation, messages in groupby(_rows(batches), itemgetter("conv_id")):
                pieces = groupby(write(messages), itemgetter(1))
                number = 0
                for trained, run in pieces:
                    for text, _ in run:
                        yield {"conv_id": conversation, "part": number, "trained": trained,
                               "text": text}
                        number += 1

        yield from _batches(parts(), schema)

    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(render, PARTS)


def read_turns(pieces: Iterable[Piece]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in the pieces of a conversation formatted by ``TURN_TEMPLATE``."""
    held = ""
    for text, _ in pieces:
        held += text
        if text.endswith("</turn>\n"):
            turn = _TURN.fullmatch(held)
            if turn:
                yield unescape(turn[1]), unescape(turn[2])
                held = ""
    if held:
        raise ValueError(f"not a turn: {held[:80]!r}")


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Reads conversations back from what ``format_conversations`` returned.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_chars`` and
    ``loss_sha256`` cover the text that is trained on, without escapes; ``formatted_chars`` counts
    the formatted text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                            ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

        def conversations() -> Iterator[dict]:
            for conversation, rows in groupby(_rows(batches), itemgetter("conv_id")):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}

                def pieces() -> Iterator[Piece]:
                    for row in rows:
                        counts["formatted_chars"] += len(row["text"])
                        if row["trained"]:
                            text = unescape(row["text"])
                            counts["loss_chars"] += len(text)
                            loss.update(text.encode())
                        yield row["text"], row["trained"]

                for role, text in read_turns(pieces()):
                    counts["n_turns"] += 1
                    turns.update(f"{role}\n{text}\n".encode())
                yield {"conv_id": conversation, "turns_sha256": turns.hexdigest(),
                       "loss_sha256": loss.hexdigest(), **counts}

        yield from _batches(conversations(), schema)

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(digest, DIGESTS)
