"""String expressions with the database hosts' text semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: Column | str) -> Column:
    """Comparison key for names: lower case with trailing spaces removed.

    The hosts compare identifiers case-insensitively and ignore trailing
    spaces; exports keep the original spelling, so joins and groupings on
    names go through this key while outputs keep the spelling as written.
    """
    return F.lower(F.rtrim(_c(c)))


def html_escape(c: Column | str) -> Column:
    """Escape text for an HTML cell: ``&`` first, then ``<`` and ``>``."""
    out = F.replace(_c(c), F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def quote_name(c: Column | str) -> Column:
    """Bracket-quote an identifier, doubling every closing bracket (``a]b`` -> ``[a]]b]``)."""
    return F.concat(F.lit("["), F.replace(_c(c), F.lit("]"), F.lit("]]")), F.lit("]"))
