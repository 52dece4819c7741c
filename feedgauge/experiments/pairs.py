"""Helpers for running multiple control/treatment comparisons in a single job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.frames import create_literal_df, union_by_name
from feedgauge.functions.measures import safe_divide

# The ``(control, treatment)`` arms of each comparison.
Pairs = Sequence[tuple[int, int]]

PAIR_SCHEMA = {"control_group": "int", "treatment_group": "int"}

# Output aliases for the two-sample tests, where sample a is the treatment and b is the control.
SIZE_EXPRS = ("n_b AS n_control", "n_a AS n_treatment")
MEAN_EXPRS = ("mean_b AS mean_control", "mean_a AS mean_treatment")
TEST_RESULT_EXPRS = ("t", "p_two_sided AS p_value")


def get_distinct_arms(pairs: Pairs) -> list[int]:
    """Return the sorted distinct arms in ``pairs``."""
    return sorted({arm for pair in pairs for arm in pair})


def build_pair_table(spark: SparkSession, pairs: Pairs) -> DataFrame:
    """Build a DataFrame with one row per distinct comparison."""
    return create_literal_df(spark, dict.fromkeys(map(tuple, pairs)), PAIR_SCHEMA)


def explode_pair_arms(comparisons: DataFrame) -> DataFrame:
    """Explode each comparison into one row per arm, adding ``exp_group`` and ``is_treatment``."""
    return comparisons.selectExpr(
        "*",
        "stack(2, control_group, false, treatment_group, true) AS (exp_group, is_treatment)",
    )


def join_units_to_pairs(units: DataFrame, pairs: Pairs) -> DataFrame:
    """Join each unit to every comparison involving its arm, adding the pair and ``is_treatment``."""
    return units.join(
        F.broadcast(explode_pair_arms(build_pair_table(units.sparkSession, pairs))),
        "exp_group",
    )


def add_pair_placeholders(pair_units: DataFrame, pairs: Pairs) -> DataFrame:
    """Add a null row per comparison to preserve empty groups without affecting aggregates."""
    return union_by_name([pair_units, build_pair_table(pair_units.sparkSession, pairs)])


def arm_sizes() -> list[Column]:
    """Return aggregate expressions that count the control and treatment units."""
    return [
        F.expr("count_if(NOT is_treatment) AS n_control"),
        F.expr("count_if(is_treatment) AS n_treatment"),
    ]


def pooled_ctr(condition: str, alias: str) -> Column:
    """Return an aggregate of total likes over total views for units matching a SQL condition."""
    return safe_divide(
        f"sum(if({condition}, likes, 0))", f"sum(if({condition}, views, 0))", alias
    )
