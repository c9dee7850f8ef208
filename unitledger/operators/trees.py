"""Hierarchies stored as parent pointers (item groups, accounts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CLOSURE_SQL = """
WITH RECURSIVE closure(ancestor, node, depth) AS (
  SELECT name, name, 0 FROM {nodes}
  UNION ALL
  SELECT n.parent_node, c.node, c.depth + 1
  FROM closure c JOIN {nodes} n ON n.name = c.ancestor
  WHERE n.parent_node IS NOT NULL
)
SELECT ancestor, node, CAST(depth AS INT) AS depth FROM closure
"""


def tree_descendants(nodes: DataFrame) -> DataFrame:
    """Ancestor-to-descendant closure of a parent-pointer table.

    ``nodes`` has ``name`` and ``parent_node`` (NULL at a root). One row per
    (ancestor, node) with ``depth`` the number of steps between them; every node
    is its own ancestor at depth 0. Trees are master data (a chart of accounts,
    item groups), so the recursion runs once per level over a small table.
    """
    spark: SparkSession = nodes.sparkSession
    return spark.sql(_CLOSURE_SQL, nodes=nodes.select("name", "parent_node"))


def subtree(nodes: DataFrame, root: str, include_self: bool = True) -> DataFrame:
    """Names of ``root`` and everything below it (``include_self=False``: strictly below)."""
    closure = tree_descendants(nodes).where(F.col("ancestor") == F.lit(root))
    if not include_self:
        closure = closure.where(F.col("depth") > 0)
    return closure.select(F.col("node").alias("name"))
