"""Exact ranks computed from value counts, avoiding a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from rollscore.functions.sql_text import array_sql, quote, struct_sql, text_literal
from rollscore.operators.relational import join_lookup, with_join_hint
from rollscore.sources.folders import materialize
from rollscore.sources.parameters import create_local_df

# Number of buckets per unit of the ordering value when computing running totals.
BUCKETS_PER_UNIT = 256


def with_running_total(
    counts: DataFrame, by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``running_total`` and ``group_total`` to a DataFrame with one row per group and value.

    The running total is the inclusive cumulative sum of ``count_col`` ordered by ``value_col``,
    a score or other number with a small range. The range is split into buckets, each summed
    separately and offset by the preceding buckets, so no task has to sort a whole group.
    """
    bucketed = materialize(counts).withColumn(
        "_slice", floor(col(value_col) * BUCKETS_PER_UNIT)
    )
    window = Window.partitionBy(*by)
    offsets = (
        bucketed.groupBy(*by, "_slice")
        .agg(F.sum(count_col).alias("_in_slice"))
        .select(
            *by,
            "_slice",
            (
                F.sum("_in_slice").over(window.orderBy("_slice")) - col("_in_slice")
            ).alias("_below"),
            F.sum("_in_slice").over(window).alias("group_total"),
        )
    )
    bucket_cumsum = F.sum(count_col).over(
        Window.partitionBy(*by, "_slice").orderBy(value_col)
    )
    return (
        join_lookup(bucketed, offsets, [*by, "_slice"])
        .withColumn("running_total", col("_below") + bucket_cumsum)
        .drop("_slice", "_below")
    )


def compute_auc(label_counts: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Compute each predictor's ``auc`` from aggregated ``positives`` and ``negatives`` counts.

    AUC is the fraction of positive-negative pairs in which the positive has the higher value.
    Ties count as 0.5 and nulls are treated as 0. The pairs are never materialized.
    """
    structs = array_sql(
        struct_sql(
            predictor=text_literal(name), value=f"coalesce(double({quote(name)}), 0)"
        )
        for name in predictors
    )
    totals = F.sum("positives").alias("positives"), F.sum("negatives").alias(
        "negatives"
    )
    unpivoted = label_counts.selectExpr("positives", "negatives", f"inline({structs})")
    counts = unpivoted.groupBy("predictor", "value").agg(*totals)
    ranked = with_running_total(counts, ["predictor"], "value", "negatives")
    u_statistic = expr("sum(positives * (running_total - negatives / 2)) AS wins")
    stats = ranked.groupBy("predictor").agg(*totals, u_statistic)

    names = create_local_df(
        label_counts.sparkSession, zip(predictors), "predictor string"
    )
    return join_lookup(
        names, with_join_hint(stats, at_most=len(predictors)), ["predictor"]
    ).selectExpr(
        "predictor",
        "coalesce(positives, 0) AS positives",
        "coalesce(negatives, 0) AS negatives",
        "try_divide(wins, double(positives) * negatives) AS auc",
    )
