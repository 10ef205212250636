"""k-means clustering of sparse vectors stored as ``(offering_id, term, weight)`` rows.

Centroids are stored in a table keyed by term, so they scale to the full vocabulary. Convergence is
checked explicitly: no cluster is empty, and almost every place is assigned to its nearest centroid.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reviewrank.functions.scoring import score_sort_key
from reviewrank.operators.joins import lookup_join, skew_join
from reviewrank.sources.scratch import stage, stage_and_count, stage_and_aggregate

# SQL templates for vector-to-centroid distance, given the dot product and both squared norms.
COSINE_DISTANCE = "1 - {dot} / sqrt({vector} * {center})"
SQUARED_DISTANCE = "greatest({vector} - 2 * {dot} + {center}, 0)"

# Convergence thresholds: at most this fraction of places may be closer to another centroid by more
# than this margin.
_MAX_REASSIGNED_FRACTION = 0.009
_MIN_DISTANCE_IMPROVEMENT = 1e-7

# Decimal places used to compare distances. Vectors within ten times that precision count as equal.
_DECIMALS = 12
_DISTANCE_TOLERANCE = 1e-11

_MAX_ITERATIONS = 200


def cluster_dense(
    places: DataFrame, columns: Sequence[str], k: int, seed: int = 42
) -> DataFrame:
    """Run Euclidean ``Clustering`` on a few numeric columns, initialized by MLlib for speed."""
    vectors, n_places = stage_and_count(
        places.select("offering_id", F.array(*columns).alias("x"))
    )
    entries = vectors.selectExpr("offering_id", "posexplode(x) AS (term, weight)")
    clustering = Clustering(entries, k, SQUARED_DISTANCE)
    if n_places <= k:
        return clustering.from_seeds()
    features = vectors.withColumn("features", array_to_vector("x"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster").fit(
        features
    )
    return clustering.from_members(
        model.transform(features).select("offering_id", "cluster")
    )


@dataclass(frozen=True)
class Clustering:
    """Groups vectors into ``k`` non-empty clusters, or one per distinct vector if there are fewer.

    Results are ``(offering_id, cluster_id, distance)``, where ``cluster_id`` is the lowest
    ``offering_id`` in the cluster and ``distance`` is the distance to its centroid.
    """

    entries: DataFrame
    k: int
    distance: str

    def from_seeds(self) -> DataFrame:
        """Run k-means with weighted farthest-first initialization.

        Each seed is the place farthest from the previous seeds, weighted by log term count.
        Random seeds tend to be places with very few terms, whose clusters gain no other members.
        """
        term_counts = self.entries.groupBy("offering_id").count()
        candidates = stage(term_counts.withColumn("gap", F.lit(None).cast("double")))
        seeds = []
        while len(seeds) < self.k:
            eligible = candidates.fillna({"gap": 1.0}).filter(
                f"gap > {_DISTANCE_TOLERANCE}"
            )
            ranked = eligible.orderBy(
                F.expr(score_sort_key("gap * ln(1 + count)")).desc(), "offering_id"
            )
            if not (next_seed := ranked.first()):
                break
            seeds.append(next_seed.offering_id)
            distances = self._distances(self._as_members(seeds[-1:]), [1])
            updated = candidates.join(distances, "offering_id").selectExpr(
                "offering_id", "count", "least(gap, distances[0]) AS gap"
            )
            candidates = stage(updated, replaces=candidates)
        return self.from_members(self._as_members(seeds))

    def _as_members(self, seeds: list[int]) -> DataFrame:
        indexed_seeds = F.posexplode(F.lit(seeds).cast("array<bigint>")).alias(
            "cluster", "offering_id"
        )
        return self.entries.sparkSession.range(1, numPartitions=1).select(indexed_seeds)

    def from_members(self, assignments: DataFrame) -> DataFrame:
        """Run k-means from the centroids of the given ``(offering_id, cluster)`` assignments."""
        assignments, sizes = self._staged_with_sizes(assignments)
        for _ in range(_MAX_ITERATIONS):
            distances, stats = stage_and_aggregate(
                self._fits(assignments, sizes),
                "count(*) AS n",
                "count_if(cluster IS NULL) AS n_unplaced",
                f"count_if(least < distance - {_MIN_DISTANCE_IMPROVEMENT}) AS n_unsettled",
                "coalesce(max(distance), 0) AS worst",
                self._sizes("nearest"),
            )
            if _has_converged(sizes, stats):
                return _assign_cluster_ids(distances)
            assignments, sizes = self._reassign(distances, stats.sizes)
        raise RuntimeError(f"The clustering did not settle in {_MAX_ITERATIONS} passes")

    def _fits(self, assignments: DataFrame, sizes: list[int]) -> DataFrame:
        """Compute each place's distance to its assigned and nearest centroids.

        ``distance`` is measured to the assigned ``cluster``, and ``least`` to the ``nearest`` one.
        """
        sort_key = f"e -> ({score_sort_key('e.value', _DECIMALS)}, e.key AS cluster)"
        distances = self._distances(assignments, sizes)
        return lookup_join(
            distances, assignments, "offering_id", "left", bound=assignments
        ).selectExpr(
            "offering_id",
            "cluster",
            "distances[cluster] AS distance",
            f"array_min(transform(map_entries(distances), {sort_key})).cluster AS nearest",
            "array_min(map_values(distances)) AS least",
        )

    def _distances(self, assignments: DataFrame, sizes: list[int]) -> DataFrame:
        """Return per-place ``distances``, mapping each non-empty cluster to its centroid distance."""
        cluster_sizes = {
            cluster: size for cluster, size in enumerate(sizes) if size
        } or {0: 1}
        mean_exprs = (
            f"sum(if(cluster = {c}, weight, 0)) / {n} AS mean_{c}"
            for c, n in cluster_sizes.items()
        )
        assigned_entries = skew_join(
            self.entries, assignments, ["offering_id"], bound=assignments
        )
        centroids, squared_norms = stage_and_aggregate(
            assigned_entries.groupBy("term").agg(
                F.expr("count(*) AS df"), *map(F.expr, mean_exprs)
            ),
            *(
                f"coalesce(sum(mean_{c} * mean_{c}), 1) AS length_{c}"
                for c in cluster_sizes
            ),
        )

        def build_map_entry(cluster: int, squared_norm: float) -> str:
            distance = self.distance.format(
                dot=f"coalesce(sum(weight * mean_{cluster}), 0)",
                vector="sum(weight * weight)",
                center=f"double('{squared_norm}')",
            )
            return f"{cluster}, {distance}"

        return (
            lookup_join(
                self.entries, centroids, "term", "left", bound=centroids, load="df"
            )
            .groupBy("offering_id")
            .agg(
                F.expr(
                    f"map({', '.join(map(build_map_entry, cluster_sizes, squared_norms))}) AS distances"
                )
            )
        )

    def _reassign(
        self, distances: DataFrame, sizes: list[int]
    ) -> tuple[DataFrame, list[int]]:
        """Assign places to their nearest centroid; reseed empty clusters with the farthest places."""
        empty_clusters = [cluster for cluster, size in enumerate(sizes) if not size]
        if not empty_clusters:
            return distances.selectExpr("offering_id", "nearest AS cluster"), sizes

        # Duplicate vectors have equal distances, so deduplicate by distance to get distinct seeds.
        distances = distances.withColumn(
            "misfit", F.expr(score_sort_key("least", _DECIMALS))
        )
        candidates = (
            distances.filter(f"least > {_DISTANCE_TOLERANCE}")
            .groupBy("misfit")
            .min("offering_id")
        )
        new_seeds = dict(
            candidates.orderBy(F.desc("misfit")).limit(len(empty_clusters)).collect()
        )
        # Leave duplicates of the new seeds unassigned, forcing the next iteration to reassign them.
        cluster = F.when(~F.col("misfit").isin(*new_seeds), F.col("nearest"))
        for offering_id, target_cluster in zip(new_seeds.values(), empty_clusters):
            cluster = F.when(
                F.col("offering_id") == offering_id, target_cluster
            ).otherwise(cluster)
        assignments = distances.select("offering_id", cluster.alias("cluster"))
        return self._staged_with_sizes(assignments.dropna())

    def _staged_with_sizes(self, assignments: DataFrame) -> tuple[DataFrame, list[int]]:
        staged, stats = stage_and_aggregate(assignments, self._sizes("cluster"))
        return staged, stats.sizes

    def _sizes(self, column: str) -> str:
        return f"array({', '.join(f'count_if({column} = {c})' for c in range(self.k))}) AS sizes"


def _has_converged(sizes: list[int], stats: Row) -> bool:
    """Check for convergence, given the cluster sizes and the latest iteration's statistics."""
    can_fill_empty_cluster = not all(sizes) and stats.worst > _DISTANCE_TOLERANCE
    # A non-empty cluster that is not the nearest for any place duplicates another cluster.
    has_duplicate = any(
        before and not after for before, after in zip(sizes, stats.sizes)
    )
    needs_reassignment = (
        stats.n_unplaced or stats.n_unsettled > _MAX_REASSIGNED_FRACTION * stats.n
    )
    return not (can_fill_empty_cluster or has_duplicate or needs_reassignment)


def _assign_cluster_ids(distances: DataFrame) -> DataFrame:
    cluster_ids = distances.groupBy("cluster").agg(
        F.expr("min(offering_id) AS cluster_id")
    )
    return distances.join(F.broadcast(cluster_ids), "cluster").select(
        "offering_id", "cluster_id", "distance"
    )
