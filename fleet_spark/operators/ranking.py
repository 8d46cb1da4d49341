"""Exact global ranks, running sums and quantiles without funnelling data into one task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) runs in a
single task, so it cannot rank a fleet-sized table. Instead:

* ``cumulative_sums`` range-partitions on the full sort key, materialises the
  partitioning once as a written table so its boundaries hold still,
  counts each partition, and adds the prefix offsets of earlier partitions to a
  per-partition running sum. The sort key must end in a unique column so a
  heavily repeated value still spreads over many partitions.
* ``exact_quantiles`` counts rows per distinct value and runs those counts through
  ``cumulative_sums``; only scalars come back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_spark.session import scratch_path

_PART = "_range_part"


def sort_column(name: str, ascending: bool = True) -> Column:
    c = F.col(name)
    return c.asc_nulls_last() if ascending else c.desc_nulls_last()


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a Parquet table in the shared work folder and reads it back.

    This cuts lineage (a lost executor re-reads files instead of recomputing the plan), fixes
    the rows so range boundaries and row order hold still, and, unlike an RDD checkpoint,
    lets later reads prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def cumulative_sums(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    sums: dict[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Adds inclusive running sums in global (value, key) order, restarting per group.

    ``order`` is a list of (column, ascending) that must be unique per row within a group;
    ``sums`` maps each output column to the expression it accumulates.
    """
    keys = [sort_column(g) for g in group_by] + [sort_column(c, asc) for c, asc in order]
    work = df
    value_names = {}
    for i, (out, expr) in enumerate(sums.items()):
        value_names[out] = f"_v{i}"
        work = work.withColumn(f"_v{i}", expr)
    # no fixed count: adaptive execution may merge small range partitions, and it only merges
    # neighbours, so partition ids stay in sort order
    ranged = work.repartitionByRange(*keys).withColumn(_PART, F.spark_partition_id())
    ranged = materialize(ranged)
    groups = list(group_by)
    totals = ranged.groupBy(_PART, *groups).agg(*[F.sum(v).alias(v) for v in value_names.values()])
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART,
        *groups,
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_off") for v in value_names.values()],
    )
    running = Window.partitionBy(_PART, *groups).orderBy(*[sort_column(c, asc) for c, asc in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # without groups there is one offset per range partition; with groups there may be many, so their written size decides
    offsets = materialize(offsets) if groups else F.broadcast(offsets)
    joined = ranged.join(offsets, [_PART, *groups], "inner")
    out = joined.select(
        *df.columns,
        *[(F.sum(v).over(running) + F.col(f"{v}_off")).alias(o) for o, v in value_names.items()],
    )
    return out


def row_numbers(
    df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "rank", group_by: Sequence[str] = ()
) -> DataFrame:
    """Exact 1-based row number in the given order (unique per group), computed distributed."""
    out = cumulative_sums(df, order, {name: F.lit(1).cast("long")}, group_by)
    return out


def equal_count_bin(rank, n, bins: int) -> Column:
    """Smallest b in 1..bins with rank <= 1 + b*(n-1)/bins, i.e. ceil(bins*(rank-1)/(n-1)); 1 when n = 1."""
    r = F.col(rank) if isinstance(rank, str) else rank
    nn = F.col(n) if isinstance(n, str) else n
    # integer numerator and denominator; the quotient is at most `bins`, so floor() of the double is exact
    b = F.greatest(F.lit(1).cast("long"), F.floor(((r - 1) * F.lit(bins) + nn - 2) / F.greatest(nn - 1, F.lit(1))))
    return F.when(nn <= 1, F.lit(1)).otherwise(b).cast("int")


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list:
    """Exact quantiles with linear interpolation at 0-based position p*(n-1); nulls skipped.

    Rows are counted per distinct value and the counts summed in order of the values, so a value
    holds the ranks below its running count. Returns Python floats, None when the column has no value.
    """
    counts = df.select(F.col(column).cast("double").alias("x")).where("x is not null").groupBy("x").agg(F.count(F.lit(1)).alias("rows"))
    upto = cumulative_sums(counts, [("x", True)], {"upto": F.col("rows")})
    n = upto.agg(F.max("upto")).first()[0]
    if n is None:
        return [None for _ in probs]
    positions = [(n - 1) * float(p) for p in probs]
    ks = sorted({math.floor(pos) for pos in positions} | {math.ceil(pos) for pos in positions})
    found = upto.agg(*[F.min(F.when(F.col("upto") > k, F.col("x"))).alias(f"k{k}") for k in ks]).first()
    values = {k: found[f"k{k}"] for k in ks}
    out = []
    for pos in positions:
        k0, k1 = math.floor(pos), math.ceil(pos)
        lo, hi = values[k0], values[k1]
        out.append(lo + (hi - lo) * (pos - k0) if k1 != k0 else lo)
    return out
