"""Strict text-to-date/time parsing.

Raw shop exports keep dates as text.  A value is accepted only when it has the
exact layout and names a real day or time; anything else becomes NULL (or, in
strict mode, fails the job).  A regular-expression guard enforces the layout,
because Spark's casts are more lenient than the layouts we accept (a cast takes
``2024-1-5`` or ``2024-01-01T10:00:00``); the try-functions then reject
impossible days such as ``2024-02-30``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2}\z"
# yyyy-MM-dd HH:mm:ss with an optional 1 to 6 digit fraction
ISO_TIMESTAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# English full month names, as written in catalog dates like "September 5, 2021"
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")
LONG_ENGLISH_DATE_LAYOUT = r"^(" + "|".join(MONTH_NAMES) + r") \d{1,2}, \d{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """DATE from text that is exactly yyyy-MM-dd and a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_LAYOUT), F.try_to_date(c, "yyyy-MM-dd"))


def iso_timestamp(c) -> Column:
    """TIMESTAMP_NTZ from exact ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_TIMESTAMP_LAYOUT), c.try_cast("timestamp_ntz"))


def long_english_date(c) -> Column:
    """DATE from trimmed text like ``September 5, 2021``; abbreviations give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(LONG_ENGLISH_DATE_LAYOUT), F.try_to_date(t, "MMMM d, yyyy"))


def month_key(date_col) -> Column:
    """``yyyy-MM`` text of a DATE column (NULL stays NULL)."""
    return F.date_format(_col(date_col), "yyyy-MM")


def date_key(date_col) -> Column:
    """Integer yyyymmdd of a DATE column (NULL stays NULL)."""
    d = _col(date_col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def epoch_seconds(ts_col) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, from its fields (no zone)."""
    ts = _col(ts_col)
    return (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def time_bucket(ts_col, seconds: int) -> Column:
    """Index of the ``seconds``-wide slot holding a TIMESTAMP_NTZ (slots start at whole seconds).

    The result is never NULL (a NULL time gets slot 0).  A nullable join key makes
    the optimizer add an ``IS NOT NULL`` filter below the projection, copying the
    whole timestamp parse into it several times; a non-nullable key avoids that.
    """
    slot = F.floor(epoch_seconds(ts_col) / F.lit(seconds)).cast("long")
    return F.coalesce(slot, F.lit(0).cast("long"))
