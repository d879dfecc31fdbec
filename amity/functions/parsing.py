"""Column expressions that turn raw text fields into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer as written in the raw files: digits only, no sign, no spaces.
DIGITS = "^[0-9]+$"

# Whitespace that separates tokens: space, tab, line feed, carriage return, form feed
# and vertical tab.  A non-breaking space is not a separator.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"


def integer_tokens(field: Column | str) -> Column:
    """Split a comma-separated id field into an array of bigint ids.

    Each piece is trimmed of surrounding spaces; pieces that are not base-10
    integers (empty, ``n/a``, ``x123``) or do not fit a bigint are dropped.  A null
    field gives null, which ``explode`` treats as no entries.
    """
    pieces = F.transform(F.split(field, ","), lambda t: F.trim(t))
    digits = F.filter(pieces, lambda t: t.rlike(DIGITS))
    ids = F.transform(digits, lambda t: t.try_cast("bigint"))
    return F.filter(ids, lambda x: x.isNotNull())


def whitespace_tokens(text: Column | str) -> Column:
    """The non-empty pieces of ``text`` between runs of whitespace, case and punctuation kept."""
    return F.filter(F.split(text, WHITESPACE_RUN), lambda t: F.length(t) > 0)


def month_day_year(dob: Column | str) -> Column:
    """Parse ``M/d/yyyy`` (one or two digit month and day, four-digit year) to a date.

    Surrounding spaces are ignored.  Any other layout, and impossible calendar dates
    such as ``2/30/1987`` or 29 February of a non-leap year, give null.
    """
    s = F.trim(dob)
    well_formed = s.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(well_formed, F.try_to_date(s, "M/d/yyyy"))
