"""Circles: connected components of the messenger's mutual contact graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import union_by_name
from feedgauge.operators.components import connected_components
from feedgauge.runtime import materialize_as_parquet
from feedgauge.skew import with_group_totals


def find_mutual_contact_components(messages: DataFrame) -> DataFrame:
    """Label each user in the message log with their circle's minimum user ID and size.

    Two users share an edge if each has messaged the other; a circle is a connected component.
    """
    endpoint_cols = ("user_id", "receiver_id")
    by_pair = messages.groupBy(
        F.least(*endpoint_cols).alias("a"), F.greatest(*endpoint_cols).alias("b")
    )
    pairs = materialize_as_parquet(
        by_pair.agg(F.expr("min(user_id) < max(user_id) AS mutual"))
    )
    all_nodes = pairs.selectExpr("explode(array(a, b)) AS node")
    components = connected_components(pairs.filter("mutual").select("a", "b"))
    members = materialize_as_parquet(
        union_by_name([all_nodes, components])
        .groupBy("node")
        .agg(F.expr("coalesce(max(component), node) AS component"))
    )
    aggregations = {"circle_id": ("min", "node"), "circle_size": ("sum", "1")}
    labelled = with_group_totals(members, "component", "node", aggregations)
    return labelled.selectExpr("node AS user_id", "circle_id", "circle_size")
