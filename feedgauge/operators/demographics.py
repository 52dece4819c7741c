"""Feed user demographics: profile counts by gender, age band, OS and source.

A user is counted once per distinct profile.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import unpivot_dimensions
from feedgauge.functions.measures import count_rows
from feedgauge.runtime import materialize

# Inclusive upper bounds of all age bands except the last.
AGE_EDGES = (18, 25, 35, 50)

DEMOGRAPHIC_COLUMNS = ("age", "gender", "os", "source")


def age_band(
    youngest_label: Column, oldest_label: Column, bin_edges: Sequence[int] = AGE_EDGES
) -> Column:
    """Bin ``age`` into bands like ``18-25``, using the given labels for the open-ended bands."""
    age = F.col("age")
    band = F.when(age <= bin_edges[0], youngest_label)
    for low, high in pairwise(bin_edges):
        band = band.when(age <= high, f"{low}-{high}")
    return band.when(age > bin_edges[-1], oldest_label)


def get_user_demographics(
    feed: DataFrame, bin_edges: Sequence[int] = AGE_EDGES
) -> DataFrame:
    """Return the feed's distinct profiles with ``gender_label`` and ``age_group`` columns.

    The outer bands are labelled from the observed age range, so ages 14 to 66 give ``13-18`` and
    ``50-66``. The logs encode female as 0; every other value, including null, is labelled male.
    """
    profiles = materialize(feed.select("user_id", *DEMOGRAPHIC_COLUMNS).distinct())
    age_bounds = profiles.agg(
        F.expr("struct(bigint(min(age)) - 1 AS below, max(age) AS top)")
    ).scalar()
    youngest_label = F.concat_ws("-", age_bounds["below"], F.lit(bin_edges[0]))
    oldest_label = F.concat_ws("-", F.lit(bin_edges[-1]), age_bounds["top"])
    return profiles.select(
        "*",
        F.expr("if(gender = 0, 'female', 'male') AS gender_label"),
        age_band(youngest_label, oldest_label, bin_edges).alias("age_group"),
    )


def crosstab_profiles(profiles: DataFrame) -> DataFrame:
    """Count profiles by age band and gender, and by OS and source, for two grouped bar charts."""
    chart_rows = profiles.selectExpr(
        "stack(2, 'age_gender', age_group, gender_label, 'os_source', os, source)"
        " AS (chart, category, series)"
    )
    return (
        chart_rows.dropna()
        .groupBy("chart", "category", "series")
        .agg(count_rows("users"))
    )


def count_profiles_by_dimension(profiles: DataFrame) -> DataFrame:
    """Count profiles by gender, by OS and by age band, excluding nulls per dimension."""
    dimensions = {"gender": "gender_label", "os": "os", "age_group": "age_group"}
    unpivoted = unpivot_dimensions(profiles, [], dimensions, "slice")
    return unpivoted.dropna().groupBy("dimension", "slice").agg(count_rows("users"))
