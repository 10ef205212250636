"""Connected components by alternating large-star and small-star passes (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.corpus import join_groups
from reviewrank.sources.scratch import release_staged, stage, stage_and_aggregate


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each endpoint of the edges ``(high, low)``, where ``high > low``.

    ``root`` is the lowest node in the component. Each pass rewires edges to lower nodes without
    adding any, until only stars remain; a chain of n nodes takes about 2 log n passes.
    """
    rewired = None
    for rewire in cycle([_large_star, _small_star]):
        nodes, stats = stage_and_aggregate(
            _aggregate_neighbours(links),
            "count_if(root < node AND n_rows > 1) AS n_unsettled",
        )
        if not stats.n_unsettled:
            return nodes.select("node", "root")
        links = rewired = stage(
            rewire(links, nodes).filter("high > low").distinct(), rewired
        )
        release_staged(nodes)


def _aggregate_neighbours(links: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum id among itself and its neighbours."""
    endpoints = links.selectExpr("explode(array(high, low)) AS node", "low")
    return endpoints.groupBy("node").agg(
        F.expr("min(low) AS root"), F.expr("count(*) AS n_rows")
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    neighbours = join_groups(
        links.selectExpr("low AS node", "high"), nodes, "node", "high"
    )
    return neighbours.selectExpr("high", "root AS low")


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    neighbours = join_groups(
        links.selectExpr("high AS node", "low"), nodes, "node", "low"
    )
    return neighbours.selectExpr("if(low = root, node, low) AS high", "root AS low")
