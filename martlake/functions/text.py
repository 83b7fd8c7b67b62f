"""Text clean-up expressions built from Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines); ``trim`` only removes spaces."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def title_case(c) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower-case the rest.

    ``initcap`` only capitalises after spaces (it gives ``Winston-salem``), so the
    text is split after every non-letter and each piece is capitalised.
    """
    pieces = F.split(_col(c), r"(?<=\P{L})", -1)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                    F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(capped, "")


def standard_city(c) -> Column:
    """Outer white space removed, then title case; NULL stays NULL."""
    return title_case(strip_whitespace(c))
