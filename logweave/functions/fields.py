"""Splitting delimited log lines into positional fields, without quoting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column | str, sep: str) -> Column:
    """All fields of ``line`` split at every ``sep``; empty fields, trailing ones included, are kept."""
    return F.split(F.col(line) if isinstance(line, str) else line, re.escape(sep), -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or null when the line is shorter."""
    return F.get(parts, index)
