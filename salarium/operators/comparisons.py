"""Pay compared between employers, between employees of one role, and between roles.

All reports start from few rows: employees are counted by what the report needs of
them before anything is joined, so neither a large employer nor a common role
is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salarium.functions import parse_money, position_pieces, role_base, role_count, role_suffix, trim_spaces
from salarium.plans import exact_percentiles, join_keys, stage
from salarium.plans.stage import shuffle_partitions

#: A record stands out when its distance from the typical pay exceeds the usual distance so many times.
SPREADS = 5
#: Cuts in the pay scale at which distributions are compared first: one less than a power of two.
CUTS = 1023


def first_role(positions: str = "positions") -> Column:
    """The first role of a position string, trimmed; NULL without positions."""
    return trim_spaces(position_pieces(positions)[0])


def employer_pay_gap(runs: DataFrame) -> DataFrame:
    """How far each employer's mean pay lies from everyone's, and why.

    An employee's usual pay is the mean over all employers of those with the same
    first base role. `gap_from_roles` is what the employer's mix of roles explains,
    `gap_from_pay` what it pays above or below the usual for them; together they are
    `gap`. `runs` come from `employer_runs`; employees without pay are left out.
    """
    pay = F.col("gross_pay").cast("decimal(38,2)") * F.col("n")
    cells = stage(
        runs.where("gross_pay IS NOT NULL")
        .groupBy("employer", role_base(first_role()).alias("role"))
        .agg(F.sum("n").alias("n"), F.sum(pay).cast("double").alias("pay")),
        "employer-roles",
    )
    usual = cells.groupBy("role").agg((F.sum("pay") / F.sum("n")).alias("usual"))
    everyone = cells.agg((F.sum("pay") / F.sum("n")).alias("everyone"))
    by_employer = join_keys(cells, usual, ["role"]).groupBy("employer").agg(
        F.sum("n").cast("long").alias("employees"),
        (F.sum("pay") / F.sum("n")).alias("mean_pay"),
        (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("usual"),
    )
    return by_employer.join(F.broadcast(everyone)).select(
        "employer",
        "employees",
        "mean_pay",
        (F.col("mean_pay") - F.col("everyone")).alias("gap"),
        (F.col("usual") - F.col("everyone")).alias("gap_from_roles"),
        (F.col("mean_pay") - F.col("usual")).alias("gap_from_pay"),
    )


def records_to_verify(raw: DataFrame, source_files: DataFrame, position: str = "Position", pay: str = "Gross") -> DataFrame:
    """Employees whose pay is zero, negative or far from that of others with the same first role.

    Distance is the absolute logarithm of pay over the role's median, so half and double
    the usual pay are equally far. Employees are listed whose distance exceeds
    `SPREADS` times the median distance in their role. Those without pay are not listed.
    """
    role = [role_base(first_role()).alias("role"), role_suffix(first_role()).alias("suffix")]
    keys = ["role", "suffix"]
    people = raw.select("file_id", trim_spaces(position).alias("positions"), parse_money(pay).alias("gross_pay"))
    people = people.select("*", *role)
    paid = stage(people.where("gross_pay > 0").groupBy(*keys, "gross_pay").agg(F.count(F.lit(1)).alias("n")), "role-pay")
    typical = exact_percentiles(paid, "gross_pay", [0.5], by=keys, weight="n", names=["typical_pay"])
    typical = stage(typical.select(*keys, F.col("typical_pay").cast("double")), "typical-pay")
    distance = F.abs(F.ln(F.col("gross_pay").cast("double") / F.col("typical_pay")))
    apart = join_keys(paid, typical, keys).withColumn("distance", distance)
    spread = exact_percentiles(apart, "distance", [0.5], by=keys, weight="n", names=["spread"]).drop("n")
    # Stored, so that Spark knows how small this table is and need not shuffle the employees.
    usual = stage(join_keys(typical, spread, keys), "usual-pay")
    far = F.when(F.col("gross_pay") > 0, distance)
    listed = join_keys(people, usual, keys, "left").where(
        (F.col("gross_pay") <= 0) | (far > SPREADS * F.col("spread"))
    )
    return listed.join(source_files.select("file_id", "employer"), "file_id", "left").select(
        "file_id",
        "employer",
        "positions",
        "gross_pay",
        "typical_pay",
        F.when(F.col("spread") > 0, far / F.col("spread")).alias("times_spread"),
    )


def _likely_pairs(paid: DataFrame, places: int) -> DataFrame:
    """Pairs of roles (``a < b``) that may be among each other's `places` most alike.

    Shares of employees up to each cut in the pay scale bound a pair's distance from
    below and above. A pair stays unless enough others are surely closer for both roles.
    `stretches` lists the classes of pay in which the pair may be farthest apart, each
    with the difference (see `lookalike_roles`) at its start.
    """
    counts = paid.groupBy("role_base", "_class").agg(F.sum("n").alias("n"))
    grid = counts.select("role_base").distinct().withColumn("_class", F.explode(F.sequence(F.lit(-1), F.lit(CUTS))))
    so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("role_base").orderBy("_class"))
    steps = grid.join(counts, ["role_base", "_class"], "left").select("role_base", "_class", so_far.alias("held"))
    held = steps.groupBy("role_base").agg(
        F.max("held").alias("all"), F.sort_array(F.collect_list(F.struct("_class", "held")))["held"].alias("held")
    )
    held = stage(held.withColumn("up_to", F.transform("held", lambda n: n / F.col("all"))), "role-shares")
    a = held.select(F.col("role_base").alias("a"), F.col("all").alias("n_a"), F.col("held").alias("held_a"), F.col("up_to").alias("x"))
    b = held.select(F.col("role_base").alias("b"), F.col("all").alias("n_b"), F.col("held").alias("held_b"), F.col("up_to").alias("y"))
    least = F.array_max(F.zip_with("x", "y", lambda x, y: F.abs(x - y)))
    first, later = [F.slice(c, 1, CUTS + 1) for c in ("x", "y")], [F.slice(c, 2, CUTS + 1) for c in ("x", "y")]
    within = F.zip_with(
        F.zip_with(later[0], first[1], lambda x, y: x - y),
        F.zip_with(later[1], first[0], lambda y, x: y - x),
        lambda above, under: F.greatest(above, under),
    )
    # One row per pair of labels, not of employees; few bytes, but much to compute for each.
    pairs = a.select("a", "x").repartition(shuffle_partitions(paid)).join(b.select("b", "y"), F.col("a") != F.col("b"))
    bounds = stage(pairs.select("a", "b", least.alias("least"), F.array_max(within).alias("most")), "role-bounds")
    nearest = Window.partitionBy("a").orderBy("most", "b").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bounds = bounds.withColumn("reach", F.coalesce(F.nth_value("most", places).over(nearest), F.lit(1.0)))
    likely = bounds.where("least <= reach + 1e-9").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "least")
    stretches = F.filter(
        F.transform(
            "within",
            lambda most, i: F.struct(
                i.alias("_class"),
                most.alias("most"),
                (F.get("held_a", i) * F.col("n_b") - F.get("held_b", i) * F.col("n_a")).alias("start"),
            ),
        ),
        lambda s: s["most"] >= F.col("least") - 1e-9,
    )
    likely = likely.groupBy("a", "b").agg(F.min("least").alias("least")).join(a, "a").join(b, "b").withColumn("within", within)
    return likely.select("a", "b", "n_a", "n_b", stretches.alias("stretches"))


def lookalike_roles(runs: DataFrame, places: int = 3, weight: str = "n") -> DataFrame:
    """For each base role, the other roles whose holders' pay is distributed most alike.

    The distance of two roles is the largest difference between their shares of employees
    earning up to any amount (0 alike, 1 apart). Ties go to the role with more
    employees, then to the lower name. Only employees with a single role without
    ``-0`` and with pay count.

    Distributions are first compared at a few cuts; only pairs that may be among the
    nearest are compared at every amount, and only between cuts where they may be farthest
    apart, each such stretch on its own.
    """
    sole = (role_count("positions") == 1) & role_suffix(first_role()).isNull() & F.col("gross_pay").isNotNull()
    paid = stage(
        runs.where(sole).groupBy(role_base(first_role()).alias("role_base"), "gross_pay").agg(F.sum(weight).cast("long").alias("n")),
        "sole-role-pay",
    )
    marks = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
    cuts = paid.agg(F.percentile_approx("gross_pay", marks, 10_000).alias("cuts"))  # only guides the work
    # The number of cuts below an amount, by halving.
    halves = F.array(*[F.lit((CUTS + 1) >> i) for i in range(1, CUTS.bit_length() + 1)])
    below = F.aggregate(
        halves,
        F.lit(0),
        lambda at, half: F.when(F.get("cuts", at + half - 1) < F.col("gross_pay"), at + half).otherwise(at),
    )
    paid = stage(paid.join(F.broadcast(cuts)).withColumn("_class", below).drop("cuts"), "sole-role-classes")
    pairs = stage(_likely_pairs(paid, places), "likely-pairs")
    stretches = pairs.select("a", "b", "n_a", "n_b", F.inline("stretches"))
    # Each side counts with the other's size, which keeps differences of shares in whole numbers.
    sides = stretches.select("a", "b", "_class", "start", F.col("a").alias("role_base"), F.col("n_b").alias("_by")).union(
        stretches.select("a", "b", "_class", "start", "b", -F.col("n_a"))
    )
    keys = ["a", "b", "_class", "start"]
    steps = paid.join(sides, ["role_base", "_class"]).groupBy(*keys, "gross_pay").agg(F.sum(F.col("n") * F.col("_by")).alias("step"))
    so_far = F.sum("step").over(Window.partitionBy(*keys).orderBy("gross_pay").rowsBetween(Window.unboundedPreceding, 0))
    gaps = steps.select("a", "b", F.abs(F.col("start") + so_far).alias("gap"))
    apart = gaps.groupBy("a", "b").agg(F.max("gap").alias("gap"))
    apart = stage(apart.join(pairs.drop("stretches"), ["a", "b"]), "role-distances")
    both = apart.select(F.col("a").alias("role_base"), F.col("b").alias("like_role"), "gap", F.col("n_a").alias("employees"), F.col("n_b").alias("like_employees")).union(
        apart.select("b", "a", "gap", "n_b", "n_a")
    )
    # gap / like_employees by long division: 27 decimals tell any two such fractions apart.
    digits, rest = [F.expr("gap div like_employees")], F.col("gap") % F.col("like_employees")
    for _ in range(3):
        more = rest * 1_000_000_000
        rest = more % F.col("like_employees")
        digits.append(F.call_function("div", more, F.col("like_employees")))
    order = Window.partitionBy("role_base").orderBy(*digits, F.col("like_employees").desc(), "like_role")
    return both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places).select(
        "role_base",
        "place",
        "like_role",
        (F.col("gap") / (F.col("employees").cast("double") * F.col("like_employees"))).alias("distance"),
        "employees",
        "like_employees",
    )
