"""Turn runs of identical rows back into one row per member, with ids.

A run is a row standing for `count` identical members whose ids are the
consecutive range starting at `first`. The whole range of ids is cut into as many
equal parts as there are tasks, and runs are cut where the parts meet. Each task gets
the pieces of one part and expands them in place, so only runs are shuffled, all
tasks emit equally many ids, and their outputs follow one another in id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.plans.stage import shuffle_partitions

# Ids that are listed at a time while a piece is expanded.
STEP = 1 << 16


def expand_runs(
    df: DataFrame,
    count: str = "n",
    first: str = "first_id",
    out: str = "employee_id",
    partitions: int | None = None,
) -> DataFrame:
    """One row per member of each run, numbered `first` .. `first + count - 1` in `out`.

    Ids start at 1. The work is even when few ids are missing and each stands in
    about as many runs as any other. `partitions` defaults to the session's
    shuffle partitions.
    """
    partitions = partitions or shuffle_partitions(df)
    last = F.col(first) + F.col(count) - 1
    # Ids per task, from one row that holds the largest id.
    share = df.agg(F.ceil(F.max(last) / partitions).cast("long").alias("_share"))
    pieces = (
        df.where(F.col(count) > 0)
        .crossJoin(F.broadcast(share))
        .withColumn("_part", F.explode(F.sequence(F.expr(f"(`{first}` - 1) div _share"), F.expr(f"(`{first}` + `{count}` - 2) div _share"))))
        .withColumn("_from", F.greatest(F.col(first), F.col("_part") * F.col("_share") + 1))
        .withColumn("_to", F.least(last, (F.col("_part") + 1) * F.col("_share")))
        .repartitionById(partitions, F.col("_part").cast("int"))
        .sortWithinPartitions("_from")
    )
    steps = pieces.select(*df.columns, "_to", F.explode(F.sequence("_from", "_to", F.lit(STEP).cast("long"))).alias("_at"))
    ids = F.sequence(F.col("_at"), F.least(F.col("_to"), F.col("_at") + (STEP - 1)))
    return steps.select(*df.columns, F.explode(ids).alias(out))
