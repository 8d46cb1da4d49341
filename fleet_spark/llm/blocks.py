"""Comparing all members of groups that may be very large."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_parts(entries: DataFrame, group: list[str], member: str, size: int) -> DataFrame:
    """Deals members of each group with at least two so that any two meet in one (group, ``one``, ``two``) block.

    A group of up to ``size`` members is one block. A larger one is cut into parts and every two parts
    form a block; ``part`` tells a member's own.
    """
    full = entries.groupBy(*group).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    dealt = entries.join(full, group).withColumn("parts", F.ceil(F.col("members") / size).cast("int"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.withColumn("one", F.least("part", "other")).withColumn("two", F.greatest("part", "other"))
    return met.drop("members", "parts", "other")


def cells(met: DataFrame, block: list[str], rows: int = 10_000):
    """Groups that hold whole blocks and about ``rows`` rows each, so that small blocks don't cost a call each."""
    return met.groupBy(F.pmod(F.xxhash64(*block), F.lit(1 + met.count() // rows)))


def block_edges(table: pa.Table, block: list[str]) -> tuple[pa.Table, np.ndarray]:
    """The rows of a cell with those of each block together, and where each block begins (one more at the end)."""
    table = table.sort_by([(c, "ascending") for c in block]).combine_chunks()
    new = np.zeros(max(len(table) - 1, 0), bool)
    for c in block:
        values = table[c].combine_chunks()
        values = (values.dictionary_encode().indices if pa.types.is_string(values.type) else values).to_numpy()
        new |= values[1:] != values[:-1]
    return table, np.concatenate([[0], 1 + np.flatnonzero(new), [len(table)]])
