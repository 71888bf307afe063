"""Full-string matching for regular expressions and file globs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, rlike, when

# With (?d), "." excludes only line feeds. By default Java also excludes CR and Unicode line terminators.
_OPEN, _CLOSE = r"(?d)\A(?:", r")\z"


def anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, preserving capture group numbers."""
    return _OPEN + pattern + _CLOSE


def full_match(text: Column, pattern: str | Column) -> Column:
    """Return whether all of ``text`` matches ``pattern``, given as a string or column."""
    if isinstance(pattern, str):
        return text.rlike(anchor_pattern(pattern))
    return rlike(text, concat(lit(_OPEN), pattern, lit(_CLOSE)))


def replace_full_match(text: Column, pattern: str, replacement: str = "$1") -> Column:
    """Expand ``replacement`` with the capture groups of a full match, or return null if there is no match."""
    return when(
        full_match(text, pattern),
        regexp_replace(text, anchor_pattern(pattern), replacement),
    )


def glob_to_regex(glob: str) -> str:
    """Convert a glob to an anchored regex. ``*`` matches any characters except ``/``; everything else is literal."""
    return anchor_pattern("[^/]*".join(map(re.escape, glob.split("*"))))
