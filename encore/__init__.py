"""encore: listening-history analytics on Spark.

Turns music streaming exports and catalogue lookups into an analysis model
(plays, tracks, artists, albums, audio profiles) plus recaps, reports,
streaming jobs and graph/ML analyses, all as Spark DataFrame plans.

Layout:
  functions/  column expressions (time zones, platform rules, ids, release dates)
  sources/    declared schemas, table readers, export-file and response decoders, sinks
  operators/  DataFrame -> DataFrame building blocks (history, catalogue, entities, ...)
  plans/      jobs that read a source folder, run operators and write tables
  streaming/  Structured Streaming versions of the ingest and running totals
"""

__version__ = "0.1.0"
