"""Column expressions shared by batch and streaming jobs. All run inside the JVM (no Python UDFs)."""

from logweave.functions.fields import field, split_fields
from logweave.functions.ips import ipv4_number, ipv4_text
from logweave.functions.times import packed_time, utc_date, utc_hour
from logweave.functions.urls import url_host

__all__ = ["field", "split_fields", "ipv4_number", "ipv4_text", "packed_time",
           "utc_date", "utc_hour", "url_host"]
