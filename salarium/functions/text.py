"""Text helpers shared by every layer."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character of the Unicode "space separator" category (Zs): the ordinary
# space, the no-break space, the en/em/thin spaces and the ideographic space.
# Tabs and line breaks are control characters, not space separators, so they stay.
SPACE_SEPARATORS = "".join(
    ch for ch in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(ch) == "Zs"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing space separators, keeping tabs; NULL stays NULL."""
    return F.trim(col_of(c), F.lit(SPACE_SEPARATORS))


def header_name(field: str | Column) -> Column:
    """A CSV header field as a comparable name: byte-order marks and double quotes
    removed, edge spaces trimmed, lower case."""
    return F.lower(trim_spaces(F.regexp_replace(col_of(field), r'[\uFEFF"]', "")))
