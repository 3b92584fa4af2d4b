"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.joins import fits_broadcast, salted_join
from turnout.session import materialize
from turnout.sources.files import scratch_folder


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component`` (the minimum reachable id) for a two-column edge list.

    Isolated nodes are omitted. The edge count never grows, and a path of any length converges in a
    logarithmic number of iterations. Each iteration is written to the shared scratch folder.
    """
    spark = pairs.sparkSession
    edges = _canonicalize_edges(pairs)
    with scratch_folder(spark) as scratch_dir:
        for iteration in count():
            # Parquet gives the planner real size statistics. A checkpoint inherits an estimate that
            # every join multiplies, which would reach millions of digits after a few iterations.
            edges.write.parquet(f"{scratch_dir}/{iteration}")
            edges = spark.read.schema(edges.schema).parquet(
                f"{scratch_dir}/{iteration}"
            )
            nodes = materialize(_find_min_neighbours(edges))
            if nodes.filter(~F.col("settled")).isEmpty():
                return nodes.selectExpr("node AS doc_id", "least AS component")
            edges = _contract_edges(edges, nodes).distinct()


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    ordered = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return ordered.filter(F.col("high") != F.col("low"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node with the minimum id among itself and its neighbours.

    A node is ``settled`` (a star's centre or leaf) if all its edges share the same lower endpoint.
    """
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    min_id = F.min("low")
    return endpoints.groupBy("node").agg(
        min_id.alias("least"), (min_id == F.max("low")).alias("settled")
    )


def _contract_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    min_neighbours = nodes.select(F.col("node").alias("low"), "least")
    can_broadcast = fits_broadcast(min_neighbours)

    def join_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(lookup), join_key)
        return salted_join(df, lookup, join_key, "inner")

    # Large-star: replace each edge's lower endpoint with that endpoint's minimum neighbour.
    rewired = join_lookup(edges, min_neighbours, "low").select("high", "least")
    rewired = rewired if can_broadcast else materialize(rewired)
    # Small-star: connect each node and all its smaller neighbours to the minimum among them.
    centres = rewired.groupBy("high").agg(F.min("least").alias("centre"))
    endpoints = F.explode(F.array("high", "least"))
    return _canonicalize_edges(
        join_lookup(rewired, centres, "high").select(endpoints, "centre")
    )
