"""Traverse a parent-child hierarchy that may contain cycles and dangling parent references."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.joins import lookup
from eventlens.workspace import materialize

ROOTED = "rooted"
ORPHANED = "orphaned"
LOOP = "loop"

_HOPS_PER_PASS = 4


def resolve_ancestors(nodes_df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return each node's `lineage` (itself, then each distinct ancestor) and traversal `status`.

    `status` is `rooted` if the path ends at a node with no parent, `orphaned` if a parent is missing
    from the table and `loop` if a node is revisited. Each iteration concatenates the paths found so
    far (pointer jumping), so the number of iterations is logarithmic in the depth.
    """
    paths_df = nodes_df.select(
        key,
        F.array(key).alias("lineage"),
        F.col(parent_col).alias("_next"),
        F.when(F.isnull(parent_col), ROOTED).alias("status"),
    )
    while True:
        next_paths_df = paths_df.select(
            F.col(key).alias("_next"),
            F.struct("lineage", "_next", "status").alias("_onward"),
        )
        for _ in range(_HOPS_PER_PASS):
            paths_df = _extend_paths(lookup(paths_df, next_paths_df, ["_next"]), key)
        paths_df = materialize(paths_df, "lineage")
        if paths_df.filter("status IS NULL").isEmpty():
            return paths_df.drop("_next")


def _extend_paths(paths_df: DataFrame, key: str) -> DataFrame:
    """Extend each path with `_onward`, the path that starts at its next ancestor."""
    status_expr = f"""CASE
        WHEN status IS NOT NULL THEN status
        WHEN _onward IS NULL THEN '{ORPHANED}'
        WHEN arrays_overlap(lineage, _onward.lineage) THEN '{LOOP}'
        ELSE _onward.status
    END"""
    return paths_df.selectExpr(
        f"`{key}`",
        "coalesce(array_union(lineage, _onward.lineage), lineage) AS lineage",
        "_onward._next AS _next",
        f"{status_expr} AS status",
    )
