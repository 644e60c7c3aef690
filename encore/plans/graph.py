"""Graph jobs over the artist co-credit graph of the current track catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import graph
from encore.plans.model import ListeningModel


def artist_collaboration_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected communities of co-credited artists: smallest member id and size."""
    lists = graph.credit_lists(ListeningModel(spark, source_dir).track_current)
    return graph.artist_components(graph.artist_vertices(lists), graph.star_edges(lists))


def artist_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Damped random-walk centrality of artists in the co-credit graph."""
    lists = graph.credit_lists(ListeningModel(spark, source_dir).track_current)
    return graph.random_walk_rank(graph.artist_vertices(lists), graph.pair_edges(lists))


def genre_label_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genres inferred for artists without any, spread from co-credited artists.

    Links are weighted by the number of current track records crediting both
    artists; known genres come from current artist records.
    """
    m = ListeningModel(spark, source_dir)
    lists = graph.credit_lists(m.track_current)
    pairs = F.flatten(F.transform(
        "artists", lambda x: F.transform(F.filter("artists", lambda y: y != x),
                                         lambda y: F.struct(x.alias("src"), y.alias("dst")))))
    edges = (lists.select(F.explode(pairs).alias("p")).groupBy("p.src", "p.dst")
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    genres = m.artist_current.select(F.col("id").alias("artist_id"), F.explode("genres").alias("genre"))
    return graph.propagate_genres(genres.where(F.col("genre").isNotNull()), edges)
