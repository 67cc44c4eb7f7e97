"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode

from feedlake.operators.skew import lookup_with_key_counts, with_aggregates
from feedlake.session import write_down


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`: the smallest reachable node.

    In each iteration, every node reconnects first its larger and then its smaller neighbours to the
    minimum of its neighbourhood, until every component is a star. Long paths halve each iteration,
    the edge list never grows, and high-degree nodes are split across tasks to avoid skew.
    """
    current_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS low", "greatest(a, b) AS high"
    )
    while True:
        current_edges = write_down(current_edges.distinct())
        nodes = write_down(
            current_edges.select(explode(array("low", "high")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low").alias("component"), count("*").alias("degree"))
        )
        if nodes.filter("component < node AND degree > 1").isEmpty():
            return nodes.drop("degree")
        component_lookup = nodes.withColumnRenamed("node", "low")
        large_star_edges = write_down(
            lookup_with_key_counts(
                current_edges, component_lookup, ["low"], "degree", ["high"]
            )
            .selectExpr("component AS low", "high")
            .distinct()
        )
        current_edges = with_aggregates(
            large_star_edges, ["high"], [F.min("low").alias("lowest")], ["low"]
        ).selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
