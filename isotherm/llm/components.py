"""Connected components using distributed union-find, with union and path compression implemented as joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from isotherm.llm.documents import Materializer


def connected_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Map each non-root `id` to `root`, the smallest id in its component, given edges from `id` to a smaller `parent`.

    Each iteration keeps a node's smallest parent, links its other parents to that one, and repoints the node to its
    grandparent. Path lengths halve per iteration, and no step collects all of a node's neighbours in one place.
    """
    edges = checkpoint(edges)
    while True:
        parents = checkpoint(edges.groupBy("id").agg(F.min("parent").alias("root")))
        union_edges = (
            edges.join(parents, "id")
            .filter("parent != root")
            .select(
                col("parent").alias("id"),
                col("root").alias("parent"),
                lit(True).alias("moved"),
            )
        )
        grandparents = parents.select(
            col("id").alias("root"), col("root").alias("above")
        )
        compressed_edges = parents.join(grandparents, "root", "left").select(
            "id",
            coalesce("above", "root").alias("parent"),
            col("above").isNotNull().alias("moved"),
        )
        edges = checkpoint(compressed_edges.unionByName(union_edges.distinct()))
        if edges.filter("moved").isEmpty():
            return parents
