"""Role labels inside a delimited position string.

A position string such as ``TEACHER; COACH`` or ``SECRETARY 260`` packs one or
more roles. Each piece between semicolons is a role; a role may end in a
three-digit contract-day count (``AIDE 183``) and a ``-0`` marker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salarium.functions.text import col_of, trim_spaces

ROLE_SEPARATOR = ";"
_DAYS_AT_END = r" [0-9]{3}\z"
_DASH0_AT_END = r"-0\z"
DASH0 = "-0"


def position_pieces(positions: str | Column) -> Column:
    """Untrimmed pieces of a position string; empty pieces are kept, NULL gives NULL."""
    return F.split(col_of(positions), ROLE_SEPARATOR, -1)


def role_count(positions: str | Column) -> Column:
    """Number of role rows a position string yields: its piece count, 0 for NULL."""
    positions = col_of(positions)
    return F.when(positions.isNull(), F.lit(0)).otherwise(F.size(position_pieces(positions)))


def contract_days(role: str | Column) -> Column:
    """Integer of a trailing space plus exactly three ASCII digits, else NULL."""
    role = col_of(role)
    return F.when(role.rlike(_DAYS_AT_END), F.substring(role, -3, 3).cast("int"))


def role_base(role: str | Column) -> Column:
    """The role without a trailing day count, then without one trailing ``-0``, trimmed."""
    role = col_of(role)
    return trim_spaces(F.regexp_replace(F.regexp_replace(role, _DAYS_AT_END, ""), _DASH0_AT_END, ""))


def role_suffix(role: str | Column) -> Column:
    """``-0`` when the role itself ends with it, else NULL."""
    role = col_of(role)
    return F.when(role.endswith(DASH0), F.lit(DASH0))
