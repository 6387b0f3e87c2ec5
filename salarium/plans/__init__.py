"""Distributed building blocks: ordered running totals, exact percentiles, run expansion."""

from salarium.plans.expand import expand_runs
from salarium.plans.numbering import in_number_order, numbered_rows, ordered_rows
from salarium.plans.stage import spread, stage
from salarium.plans.ranking import (
    bucket_count,
    exact_percentiles,
    join_keys,
    range_buckets,
    running_totals,
)

__all__ = [
    "bucket_count",
    "exact_percentiles",
    "expand_runs",
    "in_number_order",
    "join_keys",
    "numbered_rows",
    "ordered_rows",
    "range_buckets",
    "running_totals",
    "spread",
    "stage",
]
