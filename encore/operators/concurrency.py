"""Stretches of time in which several plays of one account run at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import play_instant
from encore.session import materialize

DAY_MS = 86_400_000


def _by_day(rows: DataFrame, start: str, end: str) -> DataFrame:
    """One row for each UTC day that the half-open span from ``start`` to ``end`` (ms) touches."""
    first, last = F.floor(F.col(start) / DAY_MS), F.floor((F.col(end) - 1) / DAY_MS)
    return rows.withColumn("day", F.explode(F.sequence(first, last)))


def _joined(spans: DataFrame, *keys: str) -> DataFrame:
    """Spans of the same ``keys`` that meet end to start, joined into one."""
    order = Window.partitionBy(*keys).orderBy("start")
    new = F.when(F.lag("end").over(order) == F.col("start"), 0).otherwise(1)
    return (spans.withColumn("new", new).withColumn("span", F.sum("new").over(order))
            .groupBy(*keys, "span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("peak").alias("peak")).drop("span"))


def simultaneous_plays(plays: DataFrame, longer_than_ms: int = 2000) -> DataFrame:
    """Per listener, the longest spans in which at least two plays run at every instant.

    A play runs for ``ms_played`` up to its ``ts``. Rows that differ only in
    ``source_file`` are one play; plays of no length never run. Spans of up to
    ``longer_than_ms`` are left out, because ``ts`` has whole seconds.

    Plays are cut at midnight and counted day by day, so even a listener with
    most of all plays spreads over many tasks; only the spans found are joined
    across days.
    """
    end = F.unix_millis(play_instant("ts"))
    runs = (plays.drop("source_file").distinct().where(F.col("ms_played") > 0)
            .select("username", "platform", (end - F.col("ms_played")).alias("start"), end.alias("end")))
    runs = materialize(_by_day(runs, "start", "end"))

    midnight = F.col("day") * DAY_MS
    change = F.explode(F.array(F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("by")),
                               F.struct(F.least("end", midnight + DAY_MS).alias("at"), F.lit(-1).alias("by"))))
    day = Window.partitionBy("username", "day").orderBy("at")
    levels = (runs.select("username", "day", change.alias("c"))
              .groupBy("username", "day", F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by"))
              .select("username", "day", F.col("at").alias("start"), F.lead("at").over(day).alias("end"),
                      F.sum("by").over(day).alias("peak"))
              .where(F.col("peak") >= 2))

    spans = (_joined(_joined(levels, "username", "day"), "username")
             .where(F.col("end") - F.col("start") > longer_than_ms)
             .withColumnsRenamed({"start": "span_start", "end": "span_end"}))

    # A play that runs over midnight counts on the day on which it enters the span.
    enters = F.floor(F.greatest("start", "span_start") / DAY_MS) == F.col("day")
    return (_by_day(spans, "span_start", "span_end").join(runs, ["username", "day"])
            .where((F.col("start") < F.col("span_end")) & (F.col("end") > F.col("span_start")) & enters)
            .groupBy("username", "span_start", "span_end", "peak")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("platform").alias("platforms"))
            .select("username", F.timestamp_millis("span_start").alias("overlap_start"),
                    F.timestamp_millis("span_end").alias("overlap_end"), "plays", "peak", "platforms"))
