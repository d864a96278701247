"""Address and port arguments as analysts type them.

Lists arrive as free text (``445,3389``, ``445 3389``, ``a,,b``).  They are
split on commas and white space and blanks are dropped; nothing else about the
text is changed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_SEPARATORS = r"[, \t\r\n]+"
IPV4_PATTERN = r"^((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)$"


def split_tokens(text: Column) -> Column:
    """Array of non-blank tokens; an empty array for NULL text."""
    parts = F.split(F.coalesce(text, F.lit("")), TOKEN_SEPARATORS, -1)
    return F.filter(parts, lambda t: t != "")


def sorted_distinct_tokens(text: Column) -> Column:
    return F.array_sort(F.array_distinct(split_tokens(text)))


def is_ipv4(text: Column) -> Column:
    """Dotted quad of four decimal numbers 0-255."""
    return text.rlike(IPV4_PATTERN)


def strip_ws(text: Column) -> Column:
    """Strip spaces, tabs and carriage returns at both ends (``trim`` keeps tabs)."""
    return F.regexp_replace(text, r"^[ \t\r]+|[ \t\r]+$", "")


def normalize_args(values: str | Iterable[str] | None) -> list[str]:
    """Driver-side form of :func:`split_tokens` for function parameters.

    Accepts one comma- or space-joined string or an iterable of such strings
    and returns the distinct non-blank tokens in first-seen order.
    """
    import re

    if values is None:
        return []
    if isinstance(values, str):
        values = [values]
    seen: dict[str, None] = {}
    for v in values:
        for tok in re.split(r"[, \t\r\n]+", str(v)):
            if tok:
                seen.setdefault(tok, None)
    return list(seen)
