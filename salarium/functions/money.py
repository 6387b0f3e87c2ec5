"""Dollar text to exact cents.

Pay arrives as text such as ``$80,000.01``, `` $1,500 `` or ``-$12.50``. It is
trimmed, every ``$`` and ``,`` is deleted wherever it stands, and what remains
must be an optional sign, at most ten integer digits and at most one decimal
point with at least one digit somewhere. Anything else is malformed and fails
the job: pay is never guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salarium.functions.text import col_of, trim_spaces

PAY_TYPE = "decimal(12,2)"

# Optional sign; at least one digit (before or after the point); no more than ten
# digits before the point; at most one point.
_WELLFORMED = r"^[+-]?(?=\.?[0-9])[0-9]{0,10}(\.[0-9]*)?\z"


def money_text(c: str | Column) -> Column:
    """Trimmed pay text with every dollar sign and thousands separator removed."""
    return F.translate(trim_spaces(col_of(c)), "$,", "")


def is_wellformed_money(c: str | Column) -> Column:
    """True when non-null pay text parses under the rules above; NULL for NULL."""
    return money_text(c).rlike(_WELLFORMED)


def parse_money(c: str | Column) -> Column:
    """Pay text to DECIMAL(12,2), half-cents rounded away from zero.

    NULL stays NULL. A malformed value raises inside the task, which fails the
    whole job, so no partial table is ever produced from bad pay.
    """
    c = col_of(c)
    text = money_text(c)
    return (
        F.when(c.isNull(), F.lit(None).cast(PAY_TYPE))
        .when(text.rlike(_WELLFORMED), text.cast(PAY_TYPE))
        .otherwise(F.raise_error(F.concat(F.lit("malformed pay text: "), c)).cast(PAY_TYPE))
    )
