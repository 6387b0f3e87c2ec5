"""Employee-grain pay analytics: totals, medians, thresholds, histograms,
profiles and payroll concentration.

Every operator accepts a table with a ``gross_pay`` column. When rows stand
for several identical employees, name the multiplicity column in `weight`;
counts, sums, medians and histograms then weigh each row by it. Medians are
exact (see `salarium.plans.exact_percentiles`).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from salarium.operators.common import (
    PAY_SUM_TYPE,
    counted,
    one_row_left,
    ratio_pct,
    truncated_cents,
    weight_of,
    whole_dollars,
)
from salarium.plans import exact_percentiles, expand_runs

PAY = "gross_pay"


def rank_percentiles(
    keyed: DataFrame, quantiles: Sequence[float], names: Sequence[str] | None = None
) -> DataFrame:
    """Exact pay percentiles read off keyed runs, with no sort.

    Ids rank pay descending with NULL pay last, so ids 1..M hold the M
    non-null pays and the value at 0-based ascending position r is the pay of
    id M - r. Each percentile interpolates at q * (M - 1) between two such
    lookups. One row with `n` (= M) and one column per quantile; no row
    without pay.
    """
    spark = keyed.sparkSession
    names = list(names or [f"p{int(round(q * 100))}" for q in quantiles])
    paid = keyed.where(F.col(PAY).isNotNull())
    m = paid.agg(F.sum("n").cast("long").alias("_m")).where(F.col("_m") > 0)
    qs = spark.createDataFrame(
        [(i, Decimal(repr(float(q)))) for i, q in enumerate(quantiles)], "_qi int, _q decimal(20,18)"
    )
    targets = (
        m.crossJoin(qs)
        .withColumn("_pos", F.col("_q") * (F.col("_m") - 1))
        .withColumn("_lo", F.floor("_pos").cast("long"))
        .withColumn("_hi", F.ceil("_pos").cast("long"))
        .withColumn("_frac", F.col("_pos") - F.col("_lo"))
    )
    wanted = targets.select(F.explode(F.array("_lo", "_hi")).alias("_r"), "_m").distinct()
    wanted = wanted.withColumn("_id", F.col("_m") - F.col("_r"))
    hits = paid.join(
        F.broadcast(wanted),
        (F.col("_id") >= F.col("first_id")) & (F.col("_id") < F.col("first_id") + F.col("n")),
    ).select("_r", F.col(PAY).alias("_v"))
    lo = hits.select(F.col("_r").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = hits.select(F.col("_r").alias("_hi"), F.col("_v").alias("_vhi"))
    picked = targets.join(F.broadcast(lo), "_lo").join(F.broadcast(hi), "_hi")
    value = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")
    return picked.groupBy(F.col("_m").alias("n")).agg(
        *[F.max(F.when(F.col("_qi") == i, value)).cast("decimal(38,4)").alias(nm) for i, nm in enumerate(names)]
    )


def pay_median(
    emp: DataFrame,
    weight: str | None = None,
    value: str = PAY,
    ranked: bool = False,
) -> DataFrame:
    """One row (or none without pay) with the exact median as column ``median``.

    With `ranked`, `emp` must be the complete keyed runs of a payroll (every
    employee, ids 1..N, weight ``n``) and the median is read by rank; any other
    table is aggregated with `exact_percentiles`.
    """
    if ranked:
        return rank_percentiles(emp, [0.5], ["median"]).select("median")
    return exact_percentiles(emp, value, [0.5], weight=weight, names=["median"]).select("median")


def layer_row_counts(raw: DataFrame, emp: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows of the raw, employee and role layers (layer, n_rows).

    The role count is the number of position pieces, which is exactly the
    number of role rows; `emp` needs an ``n_roles`` column.
    """
    w = weight_of(weight)
    sizes = emp.agg(
        F.sum(w).cast("long").alias("employees"),
        F.sum(w * F.col("n_roles")).cast("long").alias("roles"),
    ).crossJoin(raw.agg(F.count(F.lit(1)).alias("raw")))
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("layer"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias("n_rows"))
            for name in ("raw", "employees", "roles")
        ]
    )
    return sizes.select(F.inline(rows))


def payroll_summary(emp: DataFrame, weight: str | None = None, ranked: bool = False) -> DataFrame:
    """Head count, total, whole-dollar median and maximum pay, in one row.

    `ranked`: `emp` is complete keyed runs, so the median is read by rank.
    """
    w = weight_of(weight)
    totals = emp.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("employees"),
        F.sum(F.col(PAY) * w).alias("_total"),
        F.max(PAY).alias("max_pay"),
    )
    out = one_row_left(totals, pay_median(emp, weight, ranked=ranked))
    return out.select(
        "employees",
        F.round(F.col("_total"), 0).cast("decimal(38,0)").alias("total_payroll"),
        whole_dollars(F.col("median")).alias("median_pay"),
        "max_pay",
    )


def pay_threshold_counts(
    emp: DataFrame,
    weight: str | None = None,
    low: float = 5000,
    mid: float = 25000,
    high: float = 100000,
    ranked: bool = False,
) -> DataFrame:
    """Employees under `low`, under `mid` (overlapping) and at or over `high`, plus the median.

    `ranked`: `emp` is complete keyed runs, so the median is read by rank.
    """
    pay = F.col(PAY)
    counts = emp.agg(
        counted(pay < low, weight).alias("under_5k"),
        counted(pay < mid, weight).alias("under_25k"),
        counted(pay >= high, weight).alias("over_100k"),
    )
    out = one_row_left(counts, pay_median(emp, weight, ranked=ranked))
    return out.select(
        "under_5k", "under_25k", "over_100k", whole_dollars(F.col("median")).alias("median_pay")
    )


def pay_tail(
    emp: DataFrame, cut: float = 165000, weight: str | None = None, ranked: bool = False
) -> DataFrame:
    """Employees paid strictly above `cut`, with the uncapped maximum and median pay.

    `ranked`: `emp` is complete keyed runs, so the median is read by rank.
    """
    stats = emp.agg(
        counted(F.col(PAY) > cut, weight).alias("n_above"),
        F.max(PAY).cast("double").alias("max_pay"),
    )
    out = one_row_left(stats, pay_median(emp, weight, ranked=ranked))
    return out.select("n_above", "max_pay", F.col("median").cast("double").alias("median_pay"))


def pay_histogram(
    df: DataFrame,
    bins: int = 70,
    clip: float | None = 165000,
    weight: str | None = None,
    value: str = PAY,
) -> DataFrame:
    """Equal-width bins between the smallest and largest (capped) pay.

    Values above `clip` count as `clip`. Bin b holds x when
    b = min(bins - 1, floor((x - lo) * bins / (hi - lo))), computed on whole
    cents so the maximum lands in the last bin. Empty bins are listed with 0;
    when lo = hi there is one bin. No pay gives no rows.
    """
    spark = df.sparkSession
    x = F.col(value)
    if clip is not None:
        x = F.least(x, F.lit(clip).cast(df.schema[value].dataType))
    values = df.where(F.col(value).isNotNull()).select(
        (x * 100).cast("long").alias("_c"), weight_of(weight).alias("_w")
    )
    bounds = values.agg(F.min("_c").alias("_lo"), F.max("_c").alias("_hi")).where(
        F.col("_lo").isNotNull()
    )
    span = F.col("_hi") - F.col("_lo")
    b = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), ((F.col("_c") - F.col("_lo")) * bins / span).cast("long"))
    )
    counts = (
        values.crossJoin(F.broadcast(bounds))
        .groupBy(b.cast("int").alias("bin"))
        .agg(F.sum("_w").cast("long").alias("n"))
    )
    frame = (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .crossJoin(F.broadcast(bounds))
        .where((span != 0) | (F.col("bin") == 0))
    )
    lo = F.col("_lo").cast("double") / 100
    width = F.when(span == 0, F.lit(0.0)).otherwise(
        (F.col("_hi").cast("double") / 100 - lo) / bins
    )
    return frame.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("bin_lo"),
        (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    weight: str | None = None,
    quartiles: DataFrame | None = None,
    quartile_columns: Sequence[str] = (),
) -> DataFrame:
    """count, mean, std (sample), min, interpolated quartiles and max per column.

    NULLs are ignored. std is NULL below two values; every statistic but
    count is NULL for a column without values. Quartiles interpolate at
    q * (count - 1), as pandas does. `quartiles` may supply (column, p25, p50,
    p75) rows for `quartile_columns`, computed elsewhere (for instance by
    `rank_percentiles`); the other columns' quartiles are computed here.
    Without `columns`, every numeric column but `weight` is described.
    """
    spark = df.sparkSession
    if columns is None:
        columns = [
            f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name != weight
        ]
    w = weight_of(weight)
    common = "decimal(38,6)"
    long = df.select(
        w.alias("_w"),
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column"), F.col(c).cast(common).alias("_v")) for c in columns]
            )
        ),
    ).where(F.col("_v").isNotNull())
    first = long.groupBy("column").agg(
        F.sum("_w").cast("long").alias("count"),
        (F.sum(F.col("_v") * F.col("_w")).cast("double") / F.sum("_w").cast("double")).alias("_mean"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    dev = F.col("_v").cast("double") - F.col("_mean")
    spread = long.join(F.broadcast(first.select("column", "_mean")), "column").groupBy("column").agg(
        F.sum(dev * dev * F.col("_w")).alias("_ss")
    )
    given = list(quartile_columns) if quartiles is not None else []
    rest = long.where(~F.col("column").isin(given)) if given else long
    quart = exact_percentiles(rest, "_v", [0.25, 0.5, 0.75], by=["column"], weight="_w").drop("n")
    if quartiles is not None:
        quart = quart.unionByName(
            quartiles.select("column", *[F.col(c).cast(common).alias(c) for c in ("p25", "p50", "p75")]),
            allowMissingColumns=True,
        )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _i int")
    out = names.join(first, "column", "left").join(spread, "column", "left").join(
        quart, "column", "left"
    )
    return out.orderBy("_i").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("_mean").alias("mean"),
        F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("std"),
        F.col("_min").cast("double").alias("min"),
        F.col("p25").cast("double").alias("p25"),
        F.col("p50").cast("double").alias("p50"),
        F.col("p75").cast("double").alias("p75"),
        F.col("_max").cast("double").alias("max"),
    )


def describe_dense_key(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """The `describe_numeric` row of a key numbered 1..N without gaps, N = row count.

    For the values 1..N: mean (N + 1) / 2, sample deviation sqrt(N (N + 1) / 12),
    quantile q at 1 + q (N - 1) by linear interpolation.
    """
    n = df.agg(F.coalesce(F.sum(weight_of(weight)), F.lit(0)).cast("long").alias("count"))
    big_n = F.col("count").cast("double")
    some = F.col("count") > 0

    def at(q: float):
        return F.when(some, 1 + q * (big_n - 1))

    return n.select(
        F.lit(column).alias("column"),
        "count",
        F.when(some, (big_n + 1) / 2).alias("mean"),
        F.when(F.col("count") >= 2, F.sqrt(big_n * (big_n + 1) / 12)).alias("std"),
        F.when(some, F.lit(1.0)).alias("min"),
        at(0.25).alias("p25"),
        at(0.5).alias("p50"),
        at(0.75).alias("p75"),
        F.when(some, big_n).alias("max"),
    )


def concentration_curve(keyed: DataFrame) -> DataFrame:
    """One point per employee, highest paid first: (rank, pct_employees, pct_payroll).

    `keyed` is a table of runs with ``n``, ``first_id`` and ``pay_before``
    (see `salarium.operators.model.key_runs`). Running pay of a rank is the pay
    of all earlier runs plus this run's pay times the rank's place in it, so no
    window over employees is needed. NULL pay ranks last and adds nothing.
    """
    totals = keyed.agg(
        F.sum("n").cast("long").alias("_N"), F.sum(F.col(PAY) * F.col("n")).alias("_total")
    )
    rows = expand_runs(keyed, out="rank").crossJoin(F.broadcast(totals))
    place = F.col("rank") - F.col("first_id") + 1
    cum = F.col("pay_before") + F.coalesce(F.col(PAY), F.lit(0)) * place
    return rows.select(
        F.col("rank").cast("long").alias("rank"),
        ((F.col("rank") * 100).cast("double") / F.col("_N").cast("double")).alias("pct_employees"),
        ratio_pct(cum, F.col("_total")).alias("pct_payroll"),
    )


def concentration_at(keyed: DataFrame, marks: Sequence[int] = (25, 50)) -> DataFrame:
    """The concentration-curve point nearest each mark (no interpolation).

    Distance is |pct_employees - mark| on the curve's own doubles; a tie goes to
    the lower rank. Only ranks next to mark * N / 100 can be nearest, so just
    those candidates are scored, then their pay share is looked up in the runs.
    """
    spark = keyed.sparkSession
    totals = keyed.agg(
        F.sum("n").cast("long").alias("_N"), F.sum(F.col(PAY) * F.col("n")).alias("_total")
    ).where(F.col("_N") > 0)
    marks_df = spark.createDataFrame([(int(m),) for m in marks], "mark int")
    cand = marks_df.crossJoin(totals).select(
        "mark",
        "_N",
        "_total",
        F.explode(F.array(*[F.lit(d) for d in (-1, 0, 1, 2)])).alias("_d"),
    )
    r = F.floor(F.col("mark") * F.col("_N") / 100).cast("long") + F.col("_d")
    cand = cand.withColumn("rank", F.least(F.greatest(r, F.lit(1)), F.col("_N")))
    cand = cand.withColumn(
        "pct_employees", (F.col("rank") * 100).cast("double") / F.col("_N").cast("double")
    )
    cand = cand.withColumn("_dist", F.abs(F.col("pct_employees") - F.col("mark")))
    best = cand.groupBy("mark", "_total").agg(
        F.min_by(F.struct("rank", "pct_employees"), F.struct("_dist", "rank")).alias("_best")
    ).select("mark", "_total", "_best.rank", "_best.pct_employees")
    hit = keyed.join(
        F.broadcast(best),
        (F.col("rank") >= F.col("first_id")) & (F.col("rank") < F.col("first_id") + F.col("n")),
    )
    cum = F.col("pay_before") + F.coalesce(F.col(PAY), F.lit(0)) * (F.col("rank") - F.col("first_id") + 1)
    return hit.select(
        "mark", "rank", "pct_employees", ratio_pct(cum, F.col("_total")).alias("pct_payroll")
    ).orderBy("mark")


def highest_paid(gold: DataFrame, n: int = 10) -> DataFrame:
    """Stored gold rows with employee_id 1..n: the n highest paid, in key order."""
    return gold.where(F.col("employee_id") <= n).select(
        "employee_id", "positions", "contract_days", PAY
    ).orderBy("employee_id")


def highest_paid_runs(keyed_gold: DataFrame, n: int = 10) -> DataFrame:
    """The same rows from keyed gold runs: only ids up to n are expanded."""
    head = keyed_gold.where(F.col("first_id") <= n)
    head = head.withColumn("n", F.least(F.col("n"), F.lit(n) - F.col("first_id") + 1))
    return expand_runs(head).select("employee_id", "positions", "contract_days", PAY).orderBy("employee_id")


def approx_pay_quartiles(emp: DataFrame, accuracy: int = 10000, value: str = PAY) -> DataFrame:
    """Approximate quartiles of pay in one pass of mergeable sketches.

    Each result is an actual pay value whose rank is within about
    1 / `accuracy` of the exact quartile's; NULL without pay.
    """
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return emp.agg(q.alias("_q")).select(
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("p25", "p50", "p75"))]
    )


def median_truncated(
    emp: DataFrame, weight: str | None = None, value: str = PAY, ranked: bool = False
) -> DataFrame:
    """Exact median truncated toward zero to whole cents (one row, or none)."""
    return pay_median(emp, weight, value, ranked).select(truncated_cents(F.col("median")).alias("median"))


__all__ = [
    "PAY_SUM_TYPE",
    "approx_pay_quartiles",
    "concentration_at",
    "concentration_curve",
    "describe_dense_key",
    "describe_numeric",
    "highest_paid",
    "highest_paid_runs",
    "layer_row_counts",
    "median_truncated",
    "pay_histogram",
    "pay_median",
    "rank_percentiles",
    "pay_tail",
    "pay_threshold_counts",
    "payroll_summary",
]
