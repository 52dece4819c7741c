"""Monitor running experiments from the feed stream."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.experiments.pairs import (
    PAIR_SCHEMA,
    SIZE_EXPRS,
    TEST_RESULT_EXPRS,
    Pairs,
    get_distinct_arms,
)
from feedgauge.experiments.significance import with_welch
from feedgauge.experiments.units import Period, filter_arm_rows
from feedgauge.frames import create_literal_df, union_by_name
from feedgauge.functions.measures import FEED, IS_LIKE, IS_VIEW, count_rows, sum_columns
from feedgauge.sources.ledger import CommitLog
from feedgauge.streaming.job import StreamJob

_UNIT_KEY = ("exp_group", "user_id")
_COUNT_COLUMNS = ("actions", "likes", "views")

# Each unit's contribution to its arm's sums, which are sufficient statistics for the test.
_MOMENT_EXPRS = {
    "n": "int(actions > 0)",
    "likes": "likes",
    "views": "views",
    "likes_squared": "likes * likes",
    "views_squared": "views * views",
    "products": "likes * views",
}
_SAMPLE_STATS_SCHEMA = {
    **PAIR_SCHEMA,
    **{
        "n_a": "bigint",
        "treatment_ctr": "double",
        "mean_a": "double",
        "var_a": "double",
    },
    **{"n_b": "bigint", "control_ctr": "double", "mean_b": "double", "var_b": "double"},
}


class ExperimentMonitor(StreamJob):
    """Updates pooled CTR and the linearized t-test for each pair of arms after every batch.

    The state holds one row per experiment unit, and a batch updates only the units it contains.
    Each arm's integer sums are updated incrementally, by subtracting those units' old terms and
    adding the new ones. The target keeps every batch's result; acting on the first significant
    one (peeking) would inflate the false-positive rate.
    """

    services = (FEED,)
    columns = ("user_id", "time", "action", "exp_group")
    output_mode = "update"
    partition_by = ("batch_id",)
    schema = {
        **PAIR_SCHEMA,
        **dict.fromkeys(("n_control", "n_treatment"), "bigint"),
        **dict.fromkeys(("control_ctr", "treatment_ctr", "t", "p_value"), "double"),
        "batch_id": "bigint",
    }

    def __init__(self, spark: SparkSession, job_dir: str, pairs: Pairs, period: Period):
        super().__init__(spark, job_dir)
        self.pairs, self.period = pairs, period
        self._ledger = CommitLog(spark, f"{job_dir}/ledger")

    def transform(self, events_df: DataFrame) -> DataFrame:
        """Union the updated unit totals with the batch's rows, so the old totals can be derived."""
        actions_df = filter_arm_rows(
            events_df, self.period, get_distinct_arms(self.pairs)
        ).selectExpr(
            *_UNIT_KEY,
            f"if({IS_LIKE}, 1L, 0) AS likes",
            f"if({IS_VIEW}, 1L, 0) AS views",
        )
        totals_df = actions_df.groupBy(*_UNIT_KEY).agg(
            count_rows("actions"), *sum_columns("likes", "views")
        )
        increments_df = actions_df.selectExpr("*", "1L AS actions", "false AS is_total")
        return union_by_name(
            [totals_df.selectExpr("*", "true AS is_total"), increments_df]
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        arm_deltas = _compute_arm_deltas(batch_df).collect()
        if self._ledger.latest.get("batch_id") != batch_id:
            arm_sums = {f"arm_{arm}": self._sums(arm) for arm, *_ in arm_deltas}
            for arm, *deltas in arm_deltas:
                arm_sums[f"arm_{arm}"].update(
                    dict(zip(_MOMENT_EXPRS, map(int, deltas), strict=True))
                )
            self._ledger.record(batch_id=batch_id, **arm_sums)
        self.target.replace_partitions(
            self.read().withColumn("batch_id", F.lit(batch_id))
        )

    def read(self) -> DataFrame:
        """Return the latest test result for each pair of arms."""
        sample_stats = []
        for pair in dict.fromkeys(map(tuple, self.pairs)):
            control, treatment = map(self._sums, pair)
            sample_stats.append(
                (
                    *pair,
                    *_compute_arm_stats(treatment, control),
                    *_compute_arm_stats(control, control),
                )
            )
        results_df = with_welch(
            create_literal_df(self.spark, sample_stats, _SAMPLE_STATS_SCHEMA)
        )
        return results_df.selectExpr(
            *PAIR_SCHEMA,
            *SIZE_EXPRS,
            "control_ctr",
            "treatment_ctr",
            *TEST_RESULT_EXPRS,
        )

    def _sums(self, arm: int) -> Counter:
        return Counter(self._ledger.latest.get(f"arm_{arm}", {}))


def _compute_arm_deltas(batch_df: DataFrame) -> DataFrame:
    """Compute the batch's change to each moment sum, per arm."""
    signed_df = batch_df.selectExpr(
        "*", "explode(if(is_total, array(1, -1), array(-1))) AS sign"
    )
    totals_df = signed_df.groupBy(*_UNIT_KEY, "sign").agg(
        *(
            F.expr(f"CAST(sum(if(is_total, {name}, -{name})) AS decimal(15)) AS {name}")
            for name in _COUNT_COLUMNS
        )
    )
    return totals_df.groupBy("exp_group").agg(
        *(F.expr(f"sum(sign * {expr})") for expr in _MOMENT_EXPRS.values())
    )


def _compute_arm_stats(arm: Counter, control: Counter) -> tuple:
    """Return an arm's sample size, pooled CTR, and the mean and variance of its linearized likes."""
    n = arm["n"]
    pooled_ctr = arm["likes"] / arm["views"] if arm["views"] else None
    if n < 2 or not control["views"]:
        return n, pooled_ctr, None, None
    control_ctr = Fraction(control["likes"], control["views"])
    mean = (arm["likes"] - control_ctr * arm["views"]) / n
    sum_squares = (
        arm["likes_squared"]
        - 2 * control_ctr * arm["products"]
        + control_ctr**2 * arm["views_squared"]
    )
    return n, pooled_ctr, float(mean), float((sum_squares - n * mean**2) / (n - 1))
