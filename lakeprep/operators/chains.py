"""Resolution of successor chains by pointer jumping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from lakeprep.workspace import stage


def resolve_chain_ends(successors: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``chain_end`` and distance in ``hops``, given one ``successor`` per node.

    Both are null if the chain leads into a cycle. Each iteration doubles the distance covered by
    unresolved nodes, so a chain of n nodes takes log n iterations. While any acyclic chain is
    unresolved, each iteration resolves at least one node; once none does, the rest lead into cycles.
    """
    paths = stage(
        successors.selectExpr(
            "node", "successor AS reached", "1L AS hops", "FALSE AS ended"
        )
    )
    resolved: list[DataFrame] = []
    while True:
        unresolved = paths.filter("NOT ended")
        next_paths = reduce(DataFrame.union, resolved, unresolved).toDF(
            "reached", "further", "further_hops", "further_ended"
        )
        paths = stage(
            unresolved.join(next_paths, "reached", "left").selectExpr(
                "node",
                "coalesce(further, reached) AS reached",
                "hops + coalesce(further_hops, 0) AS hops",
                "coalesce(further_ended, TRUE) AS ended",
            )
        )
        resolved.append(paths.filter("ended"))
        if not paths.selectExpr("any(ended) AND NOT every(ended)").collect()[0][0]:
            break
    return reduce(DataFrame.union, resolved, paths.filter("NOT ended")).selectExpr(
        "node", "IF(ended, reached, NULL) AS chain_end", "IF(ended, hops, NULL) AS hops"
    )
