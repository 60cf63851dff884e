"""Cluster sets by Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from lakeprep.operators.components import connected_components, with_component
from lakeprep.operators.joins import join_summary
from lakeprep.operators.picks import max_by_key
from lakeprep.workspace import stage

_BUCKET = ["scope", "member"]
# Positional filter key. "remaining" counts a set's members from the bucket's member onward, rarest first.
_SHAPE = [*_BUCKET, "set_size", "remaining"]


def cluster_by_jaccard(sets: DataFrame, percent: int) -> DataFrame:
    """Add ``family``, the minimum ``set_id`` in each set's connected component of similar sets.

    ``sets`` has ``scope``, a unique ``set_id``, its distinct ``members`` and a ``weight`` used to
    choose representatives. Two sets in the same scope match if their Jaccard similarity is at
    least ``percent`` percent. The result is exact, but few pairs are compared:

    1. Bucket sets by their rarest members. Matching sets always share at least one bucket.
    2. Compare each set with two representatives of each of its buckets. This linear step finds
       most of every large cluster.
    3. Compare sets outside a bucket's largest cluster with the sets in that bucket that have
       enough remaining members to reach the threshold.

    Steps 1 and 3 are the prefix and positional filters of Xiao, Wang, Lin and Yu,
    "Efficient similarity joins for near duplicate detection", 2008.
    """
    buckets = stage(_build_prefix_buckets(sets, percent))
    seed_clusters = connected_components(
        _links(_pair_with_representatives(buckets), percent)
    )
    extra_edges = stage(
        _links(
            _find_remaining_candidates(
                with_component(buckets, "set_id", seed_clusters, "core"), percent
            ),
            percent,
        )
    )
    clusters = (
        seed_clusters
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(seed_clusters))
    )
    return with_component(sets, "set_id", clusters, "family")


def _build_prefix_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Explode each set's prefix: its rarest members, one more than a matching set can be missing."""
    members = sets.selectExpr("scope", "set_id", "weight", "explode(members) AS member")
    frequencies = members.groupBy(*_BUCKET).agg(expr("count(*) AS frequency"))
    min_overlap = f"(set_size * {percent} + 99) DIV 100"
    return (
        join_summary(members, frequencies, _BUCKET)
        .groupBy("scope", "set_id", "weight")
        .agg(
            expr(
                "sort_array(collect_list(struct(frequency, member))).member AS members"
            )
        )
        .withColumn("set_size", size("members"))
        .selectExpr(
            "*",
            f"posexplode(slice(members, 1, set_size - {min_overlap} + 1)) AS (rarer, member)",
        )
        .withColumn("remaining", expr("set_size - rarer"))
    )


def _pair_with_representatives(buckets: DataFrame) -> DataFrame:
    """Pair each set with its bucket's highest-weight set, both overall and among sets with the same suffix."""
    group_keys = [*_BUCKET, "likeness"]
    suffix_hash = "xxhash64(rarer, slice(members, rarer + 1, remaining))"
    groups = buckets.selectExpr("*", f"explode(array(NULL, {suffix_hash})) AS likeness")
    representatives = max_by_key(groups, group_keys, ["weight", "set_id", "members"])
    return join_summary(
        groups,
        representatives.selectExpr(
            *group_keys, "set_id AS other_id", "members AS other_members"
        ),
        group_keys,
    )


def _find_remaining_candidates(buckets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs in each bucket that span different clusters and pass the positional filter.

    Sets are joined to the distinct ``_SHAPE`` keys first, so pairs that fail the filter are never generated.
    """
    cluster_sizes = buckets.groupBy(*_BUCKET, "core").agg(expr("count(*) AS core_size"))
    largest_clusters = max_by_key(cluster_sizes, _BUCKET, ["core_size", "core"]).drop(
        "core_size"
    )
    candidates = (
        buckets.join(largest_clusters, [*_BUCKET, "core"], "left_anti")
        .selectExpr(
            *_BUCKET,
            "set_id AS other_id",
            "members AS other_members",
            "core AS other_core",
            "remaining AS reach",
        )
        .join(buckets.select(*_SHAPE).distinct(), _BUCKET)
        .filter(_meets_jaccard_threshold("least(remaining, reach)", percent))
    )
    return buckets.join(candidates, _SHAPE).filter("core != other_core")


def _links(pairs: DataFrame, percent: int) -> DataFrame:
    is_match = _meets_jaccard_threshold(
        "size(array_intersect(members, other_members))", percent
    )
    return pairs.filter(is_match).selectExpr("set_id AS a", "other_id AS b")


def _meets_jaccard_threshold(overlap_sql: str, percent: int) -> str:
    """Return a SQL predicate that checks an intersection size against the Jaccard threshold ``percent``."""
    return f"{100 + percent} * {overlap_sql} >= {percent} * (set_size + size(other_members))"
