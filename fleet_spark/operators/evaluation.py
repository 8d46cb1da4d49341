"""Model evaluation: regression error, rank-based AUC, ROC points, lift tables and permutation importance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_spark.functions.numerics import round_exact, round_half_even, safe_divide
from fleet_spark.operators.ranking import cumulative_sums, equal_count_bin, row_numbers


def regression_metrics(pred: DataFrame, actual: str, predicted: str, model: str) -> DataFrame:
    """One row: MAPE_pct over non-zero actuals, RMSE, MAE (2 decimals) and R2 (3 decimals)."""
    y, p = F.col(actual), F.col(predicted)
    err = y - p
    agg = pred.agg(
        F.avg(F.when(y != 0, F.abs(err / y))).alias("_mape"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("_mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(y).alias("_var"),
        F.count(F.lit(1)).alias("_n"),
    )
    r2 = F.lit(1.0) - safe_divide(F.col("_sse"), F.col("_var") * F.col("_n"))
    return agg.select(
        F.lit(model).alias("model"),
        round_half_even(F.col("_mape") * F.lit(100.0), 2).alias("MAPE_pct"),
        round_exact(F.sqrt("_mse"), 2).alias("RMSE"),
        round_exact("_mae", 2).alias("MAE"),
        round_exact(r2, 3).alias("R2"),
    )


def auc_by_group(scored: DataFrame, label: str, score: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve per group by the rank-sum rule (ties count one half).

    Rows are counted per distinct score, and a distributed running count in score order
    gives each score its average rank, so no group is ever gathered into one task.
    """
    groups = list(group_by)
    counts = scored.groupBy(*groups, score).agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum(F.col(label).cast("long")).alias("_pos")
    )
    running = cumulative_sums(counts, [(score, True)], {"_upto": F.col("_cnt")}, group_by=groups)
    avg_rank = F.col("_upto") - F.col("_cnt") + (F.col("_cnt") + 1) / 2.0
    per = running.groupBy(*groups).agg(
        F.sum(F.col("_pos") * avg_rank).alias("_rank_sum"),
        F.sum("_pos").alias("_p"),
        F.sum("_cnt").alias("_n"),
    )
    neg = F.col("_n") - F.col("_p")
    auc = safe_divide(F.col("_rank_sum") - F.col("_p") * (F.col("_p") + 1) / 2.0, F.col("_p") * neg)
    return per.select(*groups, F.when((F.col("_p") > 0) & (neg > 0), auc).alias("auc"))


def classification_metrics(
    scored: DataFrame, label: str, score: str, threshold: float = 0.5, group_by: Sequence[str] = ()
) -> DataFrame:
    """AUC, accuracy, precision, recall and F1 at a threshold (3 decimals); empty denominators give 0."""
    groups = list(group_by)
    y = F.col(label) == 1
    yhat = F.col(score) >= F.lit(threshold)
    counts = scored.groupBy(*groups).agg(
        F.count_if(y & yhat).alias("tp"),
        F.count_if(~y & yhat).alias("fp"),
        F.count_if(y & ~yhat).alias("fn"),
        F.count_if(~y & ~yhat).alias("tn"),
    )
    auc = auc_by_group(scored, label, score, groups)
    joined = counts.join(auc, groups, "inner") if groups else counts.crossJoin(auc)
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    precision = F.coalesce(safe_divide("tp", F.col("tp") + F.col("fp")), F.lit(0.0))
    recall = F.coalesce(safe_divide("tp", F.col("tp") + F.col("fn")), F.lit(0.0))
    f1 = F.coalesce(safe_divide(F.lit(2.0) * precision * recall, precision + recall), F.lit(0.0))
    return joined.select(
        *groups,
        F.col("auc").alias("_auc"),
        round_exact("auc", 3).alias("AUC"),
        round_exact(F.coalesce(safe_divide(F.col("tp") + F.col("tn"), n), F.lit(0.0)), 3).alias("Accuracy"),
        round_exact(precision, 3).alias("Precision"),
        round_exact(recall, 3).alias("Recall"),
        round_exact(f1, 3).alias("F1"),
    )


def roc_curve(scored: DataFrame, label: str, score: str, group_by: Sequence[str] = ()) -> DataFrame:
    """ROC points per group: a (null, 0, 0) start, then one point per distinct score, descending."""
    groups = list(group_by)
    counts = scored.groupBy(*groups, score).agg(
        F.sum(F.col(label).cast("long")).alias("_pos"), F.count(F.lit(1)).alias("_cnt")
    )
    counts = counts.withColumn("_neg", F.col("_cnt") - F.col("_pos"))
    running = cumulative_sums(
        counts,
        [(score, False)],
        {"_cpos": F.col("_pos"), "_cneg": F.col("_neg"), "point": F.lit(1).cast("long")},
        group_by=groups,
    )
    totals = counts.groupBy(*groups).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    joined = running.join(F.broadcast(totals), groups, "inner") if groups else running.crossJoin(totals)
    points = joined.select(
        *groups,
        F.col("point").cast("int").alias("point"),
        F.col(score).cast("double").alias("threshold"),
        F.coalesce(safe_divide("_cneg", "_N"), F.lit(0.0)).alias("fpr"),
        F.coalesce(safe_divide("_cpos", "_P"), F.lit(0.0)).alias("tpr"),
    )
    start = totals.select(
        *groups,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return start.unionByName(points)


def ranking_quality(scored: DataFrame, label: str, score: str, key: str, group: str) -> DataFrame:
    """Per group, not rounded: size, share of positives, AUC, lift of the top decile and share of positives in the top three."""
    sizes = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum(F.col(label).cast("long")).alias("_positives")
    )
    ranked = row_numbers(scored, [(score, False), (key, True)], "_rank", group_by=[group])
    binned = ranked.join(F.broadcast(sizes), group).withColumn("_decile", equal_count_bin("_rank", "vehicles", 10))
    top = binned.groupBy(group).agg(
        F.count_if(F.col("_decile") == 1).alias("_first"),
        F.sum(F.when(F.col("_decile") == 1, F.col(label).cast("long"))).alias("_first_positives"),
        F.coalesce(F.sum(F.when(F.col("_decile") <= 3, F.col(label).cast("long"))), F.lit(0)).alias("_top_positives"),
    )
    rate = safe_divide("_positives", "vehicles")
    joined = sizes.join(top, group).join(auc_by_group(scored, label, score, [group]), group)
    return joined.select(
        group,
        "vehicles",
        rate.alias("positive_rate"),
        "auc",
        safe_divide(safe_divide("_first_positives", "_first"), rate).alias("top_decile_lift"),
        safe_divide("_top_positives", "_positives").alias("top30_capture"),
    )


def decile_lift(scored: DataFrame, label: str, score: str, key: str, bins: int = 10) -> DataFrame:
    """Deciles of descending score (1 = riskiest): size, positives, mean score, rate, lift and capture."""
    ranked = row_numbers(scored, [(score, False), (key, True)], "_rank")
    n = scored.count()
    binned = ranked.withColumn("decile", equal_count_bin(F.col("_rank"), F.lit(n), bins))
    per = binned.groupBy("decile").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum(F.col(label).cast("long")).alias("churned"),
        F.avg(score).alias("_avg"),
    )
    # at most `bins` rows from here on
    everything = Window.partitionBy(F.lit(0))
    upto = Window.partitionBy(F.lit(0)).orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rate = round_half_even(safe_divide("churned", "vehicles"), 3)
    base = safe_divide(F.sum("churned").over(everything), F.sum("vehicles").over(everything))
    return per.select(
        F.col("decile").cast("int"),
        "vehicles",
        "churned",
        round_half_even("_avg", 3).alias("avg_prob"),
        rate.alias("churn_rate"),
        round_half_even(safe_divide(rate, base), 2).alias("lift"),
        round_half_even(safe_divide(F.sum("churned").over(upto), F.sum("churned").over(everything)), 3).alias(
            "cum_capture_rate"
        ),
    ).orderBy("decile")


def feature_drift(rows: DataFrame, table: str, base: str, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """How far each feature moved from the rows where ``table`` is ``base`` to those of every other table.

    For numbers it is the largest difference between the two shares of rows at or below any value, for texts half the
    sum of the differences between the shares of all values. Rows are counted per distinct value, and running counts in
    value order serve all tables at once. Without rows in ``base`` there is no result.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(table).count().collect()}
    others = sorted(t for t in sizes if t != base)
    tables = [base, *others] if base in sizes else []
    share = lambda t: F.coalesce(F.col(f"`{t}`"), F.lit(0)) / F.lit(float(sizes[t]))
    each = F.explode(F.array(*[F.struct(F.lit(t).alias(table), F.abs(share(base) - share(t)).alias("off")) for t in others])) if tables and others else None
    if each is None:
        return rows.sparkSession.createDataFrame([], f"{table} string, feature string, vehicles long, fitted_mean double, current_mean double, drift double")

    def counts(columns, kind):
        # one branch per feature: a task reads one column and holds the values of one feature only
        each = [rows.select(table, F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns]
        long = reduce(DataFrame.unionByName, each)
        return long.groupBy("feature", "value").agg(*[F.count_if(F.col(table) == F.lit(t)).alias(t) for t in tables])

    running = cumulative_sums(counts(numbers, "double"), [("value", True)], {f"_{t}": F.col(f"`{t}`") for t in tables}, ["feature"])
    running = running.select("feature", *[F.col(f"`_{t}`").alias(t) for t in tables])
    drift = running.select("feature", each.alias("d")).groupBy("feature", f"d.{table}").agg(F.max("d.off").alias("drift"))
    named = counts(texts, "string").select("feature", each.alias("d")).groupBy("feature", f"d.{table}").agg((F.sum("d.off") / 2).alias("drift"))
    means = rows.groupBy(table).agg(*[F.avg(c).alias(c) for c in numbers]).unpivot(table, list(numbers), "feature", "mean")
    before = means.where(F.col(table) == base).select("feature", F.col("mean").alias("fitted_mean"))
    known = rows.groupBy(table).agg(F.count(F.lit(1)).alias("vehicles"))
    out = drift.unionByName(named).join(known, table).join(means, [table, "feature"], "left").join(before, "feature", "left")
    return out.select(table, "feature", "vehicles", "fitted_mean", F.col("mean").alias("current_mean"), "drift").orderBy(table, "feature")
