"""Text cleanup for keys and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a value.  Java's (?U)\s covers the
# Unicode White_Space property; the information separators \x1c-\x1f are
# added because Python-written extracts treat them as white space too.
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Patient ids that stand for "no patient" once trimmed.
PLACEHOLDER_IDS = ("", "nan", "None")


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``str.strip``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def clean_id(col: Column | str) -> Column:
    """Trimmed id; null stays null.  Placeholders are kept (see
    :func:`is_placeholder_id`)."""
    return strip_ws(col)


def is_placeholder_id(trimmed: Column) -> Column:
    """True for a trimmed id that is empty, ``nan`` or ``None``; null for null."""
    return trimmed.isin(*PLACEHOLDER_IDS)


def real_id(col: Column | str) -> Column:
    """Trimmed id, or null when missing or a placeholder."""
    t = strip_ws(col)
    return F.when(~t.isin(*PLACEHOLDER_IDS), t)
