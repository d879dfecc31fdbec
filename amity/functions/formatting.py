"""String builders for labels, addresses and genre phrases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_zip(first: Column | str, last: Column | str, zip_code: Column | str) -> Column:
    """``First Last:zip``, every part copied as written."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last, F.lit(":"),
                    F.col(zip_code) if isinstance(zip_code, str) else zip_code)


def postal_address(street: Column | str, city: Column | str, state: Column | str) -> Column:
    """``street, city, state``, every part copied as written."""
    return F.concat_ws(", ", street, city, state)


def split_genres(genres: Column | str) -> Column:
    """The pieces of a ``|``-separated genre field, kept as written and in order."""
    return F.split(genres, "\\|", -1)


def numbered_phrase(genres: Column | str, suffix: str = "") -> Column:
    """Number the genres: `` 1) A``, `` 1) A & 2) B``, `` 1) A, 2) B & 3) C`` plus ``suffix``.

    The phrase starts with one space; ``, `` separates all but the last item, which
    follows `` & ``.  A null field gives null.
    """
    pieces = split_genres(genres)
    items = F.transform(pieces, lambda g, i: F.concat((i + 1).cast("string"), F.lit(") "), g))
    n = F.size(items)
    head = F.array_join(F.slice(items, 1, n - 1), ", ")
    body = F.when(n == 1, F.element_at(items, 1)).otherwise(
        F.concat(head, F.lit(" & "), F.element_at(items, -1))
    )
    return F.when(F.col(genres).isNotNull() if isinstance(genres, str) else genres.isNotNull(),
                  F.concat(F.lit(" "), body, F.lit(suffix)))
