"""Exact order statistics that scale past one task per group.

``percentile_disc`` and window ranks put every value of a group in one
task, which fails when one group holds a large share of the rows. Here
the (group, value) pairs are first counted (map-side combine removes
repeated values), then range-partitioned by (group, value) so a large
group spreads over many tasks. Per-partition counts give each partition's
starting position within every group; only the few partitions that hold
a requested position are ranked locally.
"""

from __future__ import annotations

from collections.abc import Sequence

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.plans.storage import materialize


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    joined = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right"):
        fixed = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys]
        rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
        return joined.select(*fixed, *rest)
    return joined.drop(*[f"_r_{k}" for k in keys])


def ceil_fraction(q: float, m):
    """ceil(q * m) in exact integer arithmetic (q taken as a short fraction)."""
    f = Fraction(q).limit_denominator(100000)
    return ((m * F.lit(f.numerator) + F.lit(f.denominator - 1)) / F.lit(f.denominator)).cast("long")


def exact_positions(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: DataFrame,
    out: str = "value",
) -> DataFrame:
    """Value at 1-based ascending position ``pos`` of each group.

    ``positions`` holds ``keys``, ``name`` and ``pos``; the result holds
    ``keys``, ``name`` and ``out``. NULL values are ignored; a position
    outside 1..n gives no row.
    """
    keys = list(keys)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    spread = (
        counted.repartitionByRange(*keys, value)
        .withColumn("_pid", F.spark_partition_id())
        .transform(lambda d: materialize(d, "order-stats"))
    )
    per_part = spread.groupBy("_pid", *keys).agg(F.sum("_n").alias("_c"))
    start = per_part.withColumn(
        "_before",
        F.coalesce(
            F.sum("_c").over(
                Window.partitionBy(*keys)
                .orderBy("_pid")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    wanted = join_keys(start, positions, keys).where(
        (F.col("pos") > F.col("_before")) & (F.col("pos") <= F.col("_before") + F.col("_c"))
    )
    local = join_keys(spread, wanted.select("_pid", *keys, "name", "pos", "_before"), ["_pid", *keys])
    w = Window.partitionBy("_pid", *keys, "name").orderBy(value)
    ranked = local.withColumn("_upto", F.sum("_n").over(w) + F.col("_before")).withColumn(
        "_from", F.col("_upto") - F.col("_n") + 1
    )
    return ranked.where((F.col("pos") >= F.col("_from")) & (F.col("pos") <= F.col("_upto"))).select(
        *keys, "name", F.col(value).alias(out)
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_col: str = "m",
) -> DataFrame:
    """For each group: the non-NULL count and, per ``name -> q``, the
    ceil(q * m)-th smallest value (the discrete percentile). Groups whose
    values are all NULL have a count of 0 and NULL statistics."""
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(value).alias(count_col))
    spec = F.array(
        *[
            F.struct(F.lit(n).alias("name"), ceil_fraction(q, F.col(count_col)).alias("pos"))
            for n, q in quantiles.items()
        ]
    )
    positions = counts.where(F.col(count_col) > 0).select(*keys, F.inline(spec))
    found = exact_positions(df, keys, value, positions)
    wide = found.groupBy(*keys).pivot("name", list(quantiles)).agg(F.first("value"))
    return join_keys(counts, wide, keys, "left").select(*keys, count_col, *quantiles)
