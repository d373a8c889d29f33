"""Text cleaning and small text readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace: the Unicode White_Space property plus the
# information separators U+001C to U+001F. U+200B and U+FEFF are not included.
WHITESPACE_RUN = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+"
_LEADING = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+"
_TRAILING = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Collapse each whitespace run to one space and trim; empty or NULL gives NULL."""
    collapsed = F.regexp_replace(_col(c), WHITESPACE_RUN, " ")
    return F.nullif(F.trim(collapsed), F.lit(""))


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (same character class as clean_text)."""
    return F.regexp_replace(F.regexp_replace(_col(c), _LEADING, ""), _TRAILING, "")


def internal_reference(c: Column | str) -> Column:
    """Text after the first ASCII 'ref' followed by optional spaces, ':' and optional spaces.

    The input is cleaned first; the accented 'Réf :' does not match.
    """
    t = clean_text(c)
    found = F.regexp_extract(t, r"[Rr][Ee][Ff]\s*:\s*(.+)", 1)
    return F.when(t.isNotNull(), clean_text(found))


def min_salary(c: Column | str) -> Column:
    """First run of ASCII digits as a long; NULL without digits, for 'None' or on overflow."""
    label = _col(c)
    digits = F.regexp_substr(label, F.lit("[0-9]+"))
    return F.when(label != F.lit("None"), digits.try_cast("bigint"))
