"""Date arithmetic for profile ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_in_years(birth: Column | str, as_of: dt.date | str) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    The year difference, minus one when ``as_of``'s month and day come before the
    birth month and day.  Month and day are compared directly, so a 29 February
    birthday is not reached on 28 February: 2000-02-29 to 2015-02-28 is 14 years.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    b = F.col(birth) if isinstance(birth, str) else birth
    before_birthday = (F.lit(as_of.month) < F.month(b)) | (
        (F.lit(as_of.month) == F.month(b)) & (F.lit(as_of.day) < F.dayofmonth(b))
    )
    years = F.lit(as_of.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return years.cast("int")
