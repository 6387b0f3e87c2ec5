"""Small helpers shared by the analytics operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAY_TYPE = "decimal(12,2)"
PAY_SUM_TYPE = "decimal(38,2)"


def weight_of(weight: str | None) -> Column:
    """Multiplicity of each row: a column of a collapsed table, or 1 per row."""
    return F.col(weight) if weight else F.lit(1)


def counted(condition: Column, weight: str | None) -> Column:
    """Weighted count of rows meeting `condition`; 0 (never NULL) when none do."""
    return F.coalesce(F.sum(F.when(condition, weight_of(weight))), F.lit(0)).cast("long")


def whole_dollars(amount: Column) -> Column:
    """Round an exact decimal amount half away from zero to whole dollars, as a double."""
    return F.round(amount, 0).cast("double")


def truncated_cents(amount: Column | str) -> Column:
    """Truncate an exact decimal amount toward zero to whole cents."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    cents = amount * 100
    whole_cents = F.when(amount >= 0, F.floor(cents)).otherwise(F.ceil(cents))
    return (whole_cents / 100).cast(PAY_TYPE)


def ratio_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is zero or NULL."""
    return F.when(
        whole.isNotNull() & (whole != 0), (part * 100).cast("double") / whole.cast("double")
    )


def top_k(df: DataFrame, measure: str, key: str, k: int | None) -> DataFrame:
    """Largest `measure` first (NULL last), ties by `key` ascending; all rows when k is None."""
    ordered = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last())
    return ordered.limit(k) if k is not None else ordered


def one_row_left(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the (at most one) row of `right` to every row of `left`; NULLs when empty."""
    return left.join(F.broadcast(right), on=F.lit(True), how="left")
