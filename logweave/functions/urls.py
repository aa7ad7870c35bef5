"""Host of a URL, kept as written (case, underscores), without user info or port."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme of ASCII letters, '://', then the authority up to the first '/', '?', '#' or the end
_AUTHORITY = r"^[A-Za-z]+://([^/?#]*)"


def url_host(url: Column) -> Column:
    """The URL's host, or null when the URL has no ``letters://`` prefix or the host is empty.

    A regex on the authority is used instead of ``parse_url`` because log URLs carry underscores
    in hosts and spaces in paths, which strict URI parsing rejects.
    """
    authority = F.regexp_extract(url, _AUTHORITY, 1)
    no_user = F.regexp_replace(authority, r"^.*@", "")
    no_port = F.regexp_replace(no_user, r":[0-9]*\z", "")
    has_scheme = url.rlike(_AUTHORITY)
    return F.when(has_scheme & (no_port != ""), no_port)
