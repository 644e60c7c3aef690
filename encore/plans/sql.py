"""SQL over the written analysis tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from encore.plans.tables import TABLE_ORDER, in_declared_order, refresh_tables, table_location
from encore.session import model_dir

# A default question for the model: each artist's listening time with its genres.
ARTIST_GENRE_TIME_SQL = """
SELECT a.artist_id, a.name, a.ms_played, a.discovery_date,
       array_sort(collect_list(g.genre)) AS genres
FROM artists a LEFT JOIN artist_genres g ON g.artist_id = a.artist_id
GROUP BY a.artist_id, a.name, a.ms_played, a.discovery_date
"""


def register_model_views(spark: SparkSession, model_dir: str | None = None) -> None:
    """Register every written analysis table as a temporary view under its own name."""
    for name in TABLE_ORDER:
        table = spark.read.parquet(table_location(spark, name, model_dir))
        in_declared_order(name, table).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, query: str, model_dir: str | None = None) -> DataFrame:
    """Run caller-supplied SQL text over the written analysis tables."""
    register_model_views(spark, model_dir)
    return spark.sql(query)


def sql_over_model(spark: SparkSession, source_dir: str, query: str = ARTIST_GENRE_TIME_SQL) -> DataFrame:
    """Run ``query`` over the written analysis tables of ``source_dir``; they are built first if any is missing."""
    out = model_dir(spark, source_dir)
    try:
        register_model_views(spark, out)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        refresh_tables(spark, source_dir, out)
    return run_sql(spark, query, out)
