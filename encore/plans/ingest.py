"""Ingestion and catalogue-maintenance jobs over one source folder.

Export files are validated once per run; the landing and quarantine tables are
written from that one parse. Lookup jobs plan, resume and audit catalogue
requests; upserts keep one current record per catalogue id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import lookups
from encore.operators.history import music_plays, raw_history
from encore.operators.indexing import with_global_index
from encore.plans.enrich import remaining_keys
from encore.plans.model import ListeningModel
from encore.plans.tables import _lineage_cut, _out, _publish, _read
from encore.schemas import PLAYS
from encore.sources import exports, responses
from encore.sources.sinks import write_table
from encore.sources.tables import Sources, balance_scan


def _parse(spark: SparkSession, source_dir: str):
    # Each body is parsed whole inside one task; spread the files over the cores.
    return exports.parse_export_files(balance_scan(Sources(spark, source_dir).export_files))


def _publish_ingest(spark: SparkSession, source_dir: str) -> None:
    files, records = _parse(spark, source_dir)
    _publish(spark, {"export_landing": exports.landing(records),
                     "export_quarantine": exports.quarantine(files, records)}, _out(spark, source_dir))


def ingest_export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate received export files; write the landing and quarantine tables; return landing."""
    _publish_ingest(spark, source_dir)
    return _read(spark, "export_landing", _out(spark, source_dir))


def export_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate received export files; write both tables; return every rejected file and record."""
    _publish_ingest(spark, source_dir)
    return _read(spark, "export_quarantine", _out(spark, source_dir))


def export_ingest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file: parsed, records, accepted, rejected, already-known plays, ts range."""
    files, records = _parse(spark, source_dir)
    return exports.ingest_audit(files, records, Sources(spark, source_dir).plays)


def append_new_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``merged_history``: the stored history plus each new play identity in the received files."""
    plays = Sources(spark, source_dir).plays
    _, records = _parse(spark, source_dir)
    added = exports.new_plays(plays, exports.landing(records))
    merged = plays.unionByName(added.select(*plays.columns))
    _publish(spark, {"merged_history": merged}, _out(spark, source_dir))
    return _read(spark, "merged_history", _out(spark, source_dir)).select(*plays.columns)


def load_export_folder(spark: SparkSession, path: str, out_dir: str, names: dict[str, str] | None = None) -> DataFrame:
    """Write ``raw_history`` in ts order, and the rejected records, from the export files at ``path``; return the former.

    ``names`` maps the export's own field names to those of the plays table.
    """
    plays, rejected = exports.checked_export_folder(spark, path, names)
    _publish(spark, {"raw_history": raw_history(plays).orderBy("ts"), "rejected_records": rejected}, out_dir)
    return _read(spark, "raw_history", out_dir)


def append_exports_to_history(spark: SparkSession, history_path: str, export_files: DataFrame) -> int:
    """Upsert the valid records of ``export_files`` into the Parquet history at ``history_path``.

    Only plays whose identity the history lacks are appended, so running the
    merge again after a stop, or with the same files, adds nothing. The new
    rows are materialized before the append, so the write never reads the
    files it is adding. Returns the number of rows appended.
    """
    history = spark.read.schema(PLAYS).parquet(history_path)
    _, records = exports.parse_export_files(export_files)
    added = _lineage_cut(spark, exports.new_plays(history, exports.landing(records))
                         .select(*history.columns))
    n = added.count()
    if n:
        write_table(added, history_path, "append")
    return n


def decode_catalog_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per returned record of every successful stored lookup response."""
    return responses.decode_catalog_responses(Sources(spark, source_dir).catalog_responses)


def _upsert(spark: SparkSession, source_dir: str, table: str, endpoint: str) -> DataFrame:
    src = Sources(spark, source_dir)
    merged = responses.upsert_catalog(getattr(src, table), src.catalog_responses, endpoint)
    _publish(spark, {f"current_{table}": merged}, _out(spark, source_dir))
    return _read(spark, f"current_{table}", _out(spark, source_dir))


def upsert_track_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge stored track lookups with decoded track responses into the current track catalogue."""
    return _upsert(spark, source_dir, "track_catalog", "tracks")


def upsert_artist_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge stored artist lookups with decoded artist responses into the current artist catalogue."""
    return _upsert(spark, source_dir, "artist_catalog", "artists")


def upsert_album_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge stored album lookups with decoded album responses into the current album catalogue."""
    return _upsert(spark, source_dir, "album_catalog", "albums")


def upsert_feature_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge stored feature lookups with decoded feature responses into the current feature catalogue."""
    return _upsert(spark, source_dir, "feature_catalog", "audio-features")


def _keys(m: ListeningModel) -> DataFrame:
    return lookups.lookup_keys(music_plays(m.plays), m.played)


def lookup_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan catalogue requests per endpoint; the plan is stored before any fetch."""
    plan = lookups.plan_batches(_keys(ListeningModel(spark, source_dir)))
    _publish(spark, {"lookup_plan": plan}, _out(spark, source_dir))
    return _read(spark, "lookup_plan", _out(spark, source_dir))


def resume_lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Needed lookup keys that no successful stored response covers yet."""
    return remaining_keys(spark, source_dir)


def _resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ListeningModel(spark, source_dir)
    needed = lookups.involvement(music_plays(m.plays), m.played)
    return lookups.with_resolution(needed, {
        "track": m.src.track_catalog, "album": m.src.album_catalog,
        "artist": m.src.artist_catalog, "features": m.src.feature_catalog})


def unresolved_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Played keys without a catalogue record and the plays and time each one hides."""
    return lookups.unresolved_keys(_resolution(spark, source_dir))


def catalog_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per key kind: needed and unresolved keys and time, and the resolved share."""
    return lookups.catalog_coverage(_resolution(spark, source_dir))


def chronological_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Music plays numbered 1..N in ts order; written in that order, which the numbering leaves in place."""
    m = ListeningModel(spark, source_dir)
    rows = music_plays(m.plays).select("ts", "username", "track_id", "ms_played")
    numbered = with_global_index(rows, "_i", "ts").select(
        (F.col("_i") + 1).alias("seq"), "ts", "username", "track_id", "ms_played")
    _publish(spark, {"chronological_history": numbered}, _out(spark, source_dir))
    return _read(spark, "chronological_history", _out(spark, source_dir))


