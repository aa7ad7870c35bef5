"""IPv4 dotted text to its big-endian number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_number(ip: Column) -> Column:
    """``a*16777216 + b*65536 + c*256 + d`` for exactly four dot-separated groups of one to three
    ASCII digits, each at most 255 (leading zeros allowed); null for anything else."""
    octets = [F.regexp_extract(ip, _DOTTED, i).cast("bigint") for i in range(1, 5)]
    number = (F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16)
              + F.shiftleft(octets[2], 8) + octets[3])
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    return F.when(ip.rlike(_DOTTED) & in_range, number)


def ipv4_text(number: Column) -> Column:
    """The dotted address of an IPv4 number; null outside 0 to 4294967295."""
    parts = [F.shiftrightunsigned(number, bits).bitwiseAND(255).cast("string") for bits in (24, 16, 8, 0)]
    return F.when(number.between(0, 4294967295), F.concat_ws(".", *parts))
