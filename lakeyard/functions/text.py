"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space as Python's ``str.strip``
# sees it: ASCII spaces, tabs and line breaks, the file/group/record/unit
# separators, next-line, and every space or line/paragraph separator (such as
# the no-break space). ``trim`` alone removes only the ASCII space.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
_EDGE_SPACE = rf"^{_WS}+|{_WS}+$"


def trim_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing white space of every kind; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_name(c: Column | str) -> Column:
    """Trimmed, lower-cased name, for comparing event names and the like."""
    return F.lower(trim_whitespace(c))
