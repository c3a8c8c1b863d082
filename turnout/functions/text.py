"""Column functions that clean the printed text of schedule feeds.

Whitespace means the Unicode White_Space characters (tab, no-break space,
ideographic space, ...).  Java regular expressions only match those with
``\\s`` under the UNICODE_CHARACTER_CLASS flag, so every pattern here carries
``(?U)``.  Trimming uses ``btrim`` with that character set: plain ``trim``
removes ASCII spaces only, and a set trim is about twice as fast as the
equivalent pair of regular expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.schemas import NEUTRAL_SITE_MARKER

# The Unicode White_Space characters, in code point order.
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Trim Unicode whitespace (tab, no-break space, ...) from both ends."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only whitespace."""
    return F.coalesce(strip_space(c) == F.lit(""), F.lit(True))


def strip_marker(c: Column | str, marker: str = NEUTRAL_SITE_MARKER) -> Column:
    """Delete every occurrence of ``marker`` plus the whitespace before it, then trim."""
    pattern = r"(?U)\s*" + re.escape(marker)
    return strip_space(F.regexp_replace(_col(c), pattern, ""))


def strip_trailing_code(c: Column | str) -> Column:
    """Remove a final whitespace run plus 2-3 lower-case letters (home team code), then trim.

    The deletion runs before the trim, so a name padded with a trailing blank keeps its code.
    """
    return strip_space(F.regexp_replace(_col(c), r"(?U)\s+[a-z]{2,3}\z", ""))


def strip_leading_code(c: Column | str) -> Column:
    """Remove 2-3 leading lower-case letters plus whitespace (away team code), then trim."""
    return strip_space(F.regexp_replace(_col(c), r"(?U)^[a-z]{2,3}\s+", ""))


_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def to_integer(c: Column | str) -> Column:
    """Parse a printed head count: digits with optional sign and fraction, truncated.

    ``'995.0'`` gives 995; anything else (``'1,833'``, ``'n/a'``, blank) gives null.
    Only the part before the point is cast; ``try_cast`` keeps an out-of-range
    figure null instead of failing the job under ANSI mode.
    """
    t = strip_space(c)
    return F.when(t.rlike(_NUMBER), F.substring_index(t, ".", 1).try_cast("bigint"))


def integer_status(c: Column | str) -> Column:
    """'missing' for null/blank text, 'ok' when :func:`to_integer` parses it, else 'invalid'."""
    return (
        F.when(is_blank(c), F.lit("missing"))
        .when(to_integer(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a trimmed ``yyyy-MM-dd`` date; a non-date or impossible date gives null."""
    t = strip_space(c)
    return F.when(t.rlike(_ISO_DATE), F.try_to_timestamp(t, F.lit(fmt)).cast("date"))


def date_status(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """'missing' for null/blank text, 'ok' for a real calendar date, else 'invalid'."""
    return (
        F.when(is_blank(c), F.lit("missing"))
        .when(parse_date(c, fmt).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def encode_ordinal(c: Column | str, levels: tuple[str, ...] | list[str]) -> Column:
    """1-based position of the trimmed label in ``levels`` (exact case), 0 when unknown or null."""
    arr = F.array(*[F.lit(v) for v in levels])
    return F.coalesce(F.array_position(arr, strip_space(c)), F.lit(0)).cast("int")


def known_label(c: Column | str, levels: tuple[str, ...] | list[str]) -> Column:
    """The trimmed label when it is one of ``levels``, else null."""
    t = strip_space(c)
    return F.when(t.isin(*levels), t)
