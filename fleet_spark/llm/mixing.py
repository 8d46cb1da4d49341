"""Mixing sources to target weights.

Words are summed per source, each source gets a target from its weight (never more than
``most`` times its own words), and target / words is its repetition rate. Every document is
taken floor(rate) times, plus one more time with a probability equal to the fraction.

The extra copies are drawn by a hash of seed, key and text, which puts every document at its own place
between 0 and 1. A source's documents up to a cut are drawn. The cut lies near the fraction, exactly where
the words drawn come closest to what the target still lacks; independent draws at the fraction itself
would miss the target of a source with few or very uneven documents by far.

Only a document's source, place and size are ranked. Texts are read once, when copies are made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_spark.llm.rows import packed, word_count
from fleet_spark.operators.ranking import cumulative_sums, materialize, row_numbers


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words per source from (``no_name``, ``name``, ``size``) rows; ``no_name`` marks a null source.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times
    all words in proportion to them. A target stops at ``most`` times its source's words and the
    excess goes to the others by weight: target = min(cap, level * weight) with one common level.
    A source is full if the sum of all targets, at the level where it just fills up, is within the total.
    """
    totals = materialize(sizes.groupBy("no_name", "name").agg(F.sum("size").alias("source_size")))
    ranked = row_numbers(totals, [("no_name", True), ("name", True)], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    ranked = ranked.withColumn("fills_at", F.col("cap") / F.col("weight")).drop("place")
    summed = materialize(
        cumulative_sums(
            ranked,
            [("fills_at", True), ("no_name", True), ("name", True)],
            {"caps": F.col("cap"), "weights": F.col("weight")},
        )
    )
    whole = summed.agg(F.sum("source_size"), F.sum("weight")).first()
    total, all_weights = share * (whole[0] or 0), whole[1] or 0.0
    full = F.col("caps") + F.col("fills_at") * (F.lit(all_weights) - F.col("weights")) <= F.lit(total)
    taken = summed.where(full).agg(F.sum("cap"), F.sum("weight")).first()
    left = all_weights - (taken[1] or 0.0)
    level = (total - (taken[0] or 0.0)) / left if left > 0 else 0.0
    target = F.when(full, F.col("cap")).otherwise(F.least(F.col("cap"), F.lit(level) * F.col("weight")))
    return summed.select("no_name", "name", "source_size", target.alias("target"))


def copy_rules(
    sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """One row per source of (``no_name``, ``name``, ``size``, ``place``) rows: its ``source_size``, ``target``,
    the copies that every document gets (``times``) and the ``cut`` up to which places get one more.

    Documents without words have size 0 and follow their source's rule. A source without any word has
    target 0 and none of its documents is taken.
    """
    targets = source_targets(sized, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = materialize(targets.withColumn("times", F.floor(rate)).withColumn("lacking", F.col("target") - F.col("times") * F.col("source_size")))
    places = sized.groupBy("no_name", "name", "place").agg(F.sum("size").alias("size"))
    drawn = cumulative_sums(places, [("place", True)], {"upto": F.col("size")}, ["no_name", "name"])
    # a place is drawn if that brings the sum closer to what is lacking
    nearer = drawn.join(targets.where("lacking > 0"), ["no_name", "name"]).where("2 * upto - size <= 2 * lacking")
    cuts = nearer.groupBy("no_name", "name").agg(F.max("place").alias("cut"))
    return materialize(targets.join(cuts, ["no_name", "name"], "left").drop("lacking"))


COPIES = "times + if(place <= cut, 1, 0)"  # no document of a source without a cut gets one more


def _drawn(key: str, text: str, source: str, seed: str) -> dict:
    """Working columns of a document: its source, where null has a mark of its own, and its place in the draw."""
    return {
        "no_name": F.col(source).isNull(),
        "name": F.coalesce(F.col(source).cast("string"), F.lit("")),
        "place": F.xxhash64(F.lit(seed), F.col(key), F.col(text)),
    }


def mix(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: str = "mix", **how) -> DataFrame:
    """The mixed corpus: every input row as often as it is taken, with the input's columns.

    Rows with equal key and text share a place in the draw. An empty table gives an empty mix.
    """
    drawn = _drawn(key, text, source, seed)
    sized = materialize(df.select(word_count(text).alias("size"), *[c.alias(n) for n, c in drawn.items()]))
    rules = copy_rules(sized, **how).drop("source_size", "target")
    taken = packed(df, **drawn).join(rules, ["no_name", "name"]).select("row", F.expr(COPIES).alias("copies")).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document of ``documents`` the mix takes, and its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    drawn = _drawn("doc_id", "text", "source", "mix")
    sized = materialize(docs.select("doc_id", word_count("text").alias("size"), *[c.alias(n) for n, c in drawn.items()]))
    planned = sized.join(copy_rules(sized), ["no_name", "name"]).withColumn("copies", F.expr(COPIES).cast("long"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
