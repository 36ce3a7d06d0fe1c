"""Voter segmentation by k-means clustering of the distinct voting patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from rollscore.elections import Calendar
from rollscore.functions.election_sets import VoteBitset
from rollscore.functions.sql_text import array_sql
from rollscore.operators.relational import join_lookup, left_join_groups, with_join_hint
from rollscore.sources.folders import materialize

_SEED = 1


def with_segments(
    history: DataFrame, calendar: Calendar, num_segments: int
) -> DataFrame:
    """Return the ever-eligible rows with a ``segment`` and the squared ``distance`` to its centroid.

    A row's vector holds its cleaned votes, imputed with the election's turnout where ineligible.
    Clustering the patterns, weighted by record count, is equivalent to clustering all rows.
    """
    eligible = history.where("n_eligible > 0")
    pattern_columns = ["n_eligible", *VoteBitset(calendar).columns]
    patterns = materialize(_build_pattern_vectors(eligible, calendar, pattern_columns))
    if patterns.isEmpty():
        return eligible.selectExpr(
            "*", "int(NULL) AS segment", "double(NULL) AS distance"
        )
    points = patterns.withColumn("features", array_to_vector("vector"))
    kmeans = KMeans(
        k=num_segments, weightCol="records", predictionCol="segment", seed=_SEED
    )
    clustered = kmeans.fit(points).transform(points)

    # The model's centres lag its final assignment by one iteration, so recompute the centroids.
    mean_sql = array_sql(
        f"sum(vector[{i}] * records) / sum(records)" for i in range(len(calendar))
    )
    centroids = clustered.groupBy("segment").agg(expr(f"{mean_sql} AS mean"))
    squared_diffs = "zip_with(vector, mean, (own, typical) -> pow(own - typical, 2))"
    assignments = join_lookup(
        clustered, with_join_hint(centroids, at_most=num_segments), ["segment"]
    ).selectExpr(
        *pattern_columns,
        "segment",
        f"aggregate({squared_diffs}, 0D, (sum, square) -> sum + square) AS distance",
    )
    return left_join_groups(eligible, materialize(assignments), pattern_columns)


def _build_pattern_vectors(
    history: DataFrame, calendar: Calendar, pattern_columns: list[str]
) -> DataFrame:
    votes = VoteBitset(calendar)
    patterns = history.groupBy(*pattern_columns).agg(count("*").alias("records"))
    rates = patterns.agg(expr(array_sql(map(votes.turnout_rate, calendar))))
    elements = (
        f"coalesce({votes.cleaned(e)}, rates[{i}], 0)" for i, e in enumerate(calendar)
    )
    vectors = patterns.withColumn("rates", rates.scalar()).selectExpr(
        *pattern_columns, "records", f"{array_sql(elements)} AS vector"
    )
    # Sort so that the seeded initialization, and therefore the segments, are reproducible.
    return vectors.sortWithinPartitions(*pattern_columns)
