"""Jobs that build and write the eleven analysis tables.

Each table job writes its table (and its bridge table, where one belongs to it)
into the model folder, replacing the previous version, and returns the
written table. ``refresh_all_tables`` rebuilds all eleven in dependency order,
each later table read back from the ones written before it in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions import DEFAULT_TZ
from encore.operators import entities, profiles
from encore.operators.catalog import current_records, slim_album_records, slim_track_records
from encore.operators.history import LOCAL_COLUMNS, clean_from_raw
from encore.operators.history import raw_history as raw_op
from encore.plans.model import ListeningModel
from encore.session import materialize, model_dir
from encore.sources.sinks import write_table
from encore.sources.tables import Sources

# The analysis tables in the order they are built.
TABLE_ORDER = [
    "raw_history", "clean_history", "tracks", "track_artists", "artists", "artist_genres",
    "albums", "album_artists", "audio_features", "artist_audio_features",
    "album_audio_features",
]


def table_location(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return f"{(out_dir or model_dir(spark)).rstrip('/')}/{name}"


# Tables written in folders per local year, so year-bounded reads prune whole folders.
PARTITIONED = {"clean_history": ["stream_year"]}


def _publish(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str | None = None) -> None:
    for name, df in tables.items():
        write_table(df, table_location(spark, name, out_dir), "replace", PARTITIONED.get(name))


def in_declared_order(name: str, df: DataFrame) -> DataFrame:
    """A table read from disk with its columns in their own order; reading moves those of partition folders to the end."""
    return df.select(*[c for c in df.columns if c not in ("track_id", *LOCAL_COLUMNS)], "track_id",
                     *LOCAL_COLUMNS) if name in PARTITIONED else df


def _read(spark: SparkSession, name: str, out_dir: str | None = None,
          columns: list[str] | None = None) -> DataFrame:
    df = in_declared_order(name, spark.read.parquet(table_location(spark, name, out_dir)))
    return df.select(*columns) if columns else df


def _out(spark: SparkSession, source_dir: str) -> str:
    """The model folder of the tables built from ``source_dir``."""
    return model_dir(spark, source_dir)


def _lineage_cut(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so two writes reuse one computation."""
    return materialize(df)


def build_raw_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``raw_history``: music plays, podcast columns dropped, rows in ts order.

    The sort's range partitioning already spreads the rows, so the scan is
    read as stored rather than balanced first.
    """
    out = _out(spark, source_dir)
    _publish(spark, {"raw_history": raw_op(Sources(spark, source_dir).plays).orderBy("ts")}, out)
    return _read(spark, "raw_history", out)


def build_clean_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``clean_history``: localized, platform-simplified, private columns removed."""
    m = ListeningModel(spark, source_dir)
    clean = m.clean_history
    # Rows of a year meet before the write, in tasks of even size, so that not every task writes a file per year.
    _publish(spark, {"clean_history": clean.hint("rebalance", "stream_year")}, _out(spark, source_dir))
    return _read(spark, "clean_history", _out(spark, source_dir), clean.columns)


def _publish_tracks(spark: SparkSession, m: ListeningModel) -> DataFrame:
    played = _lineage_cut(spark, m.played)
    _publish(spark, {"tracks": entities.tracks_table(played),
                     "track_artists": entities.track_artists(played)}, _out(spark, m.source_dir))
    return played


def build_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``tracks`` and ``track_artists``; return ``tracks``."""
    _publish_tracks(spark, ListeningModel(spark, source_dir))
    return _read(spark, "tracks", _out(spark, source_dir))


def build_track_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``tracks`` and ``track_artists``; return ``track_artists``."""
    _publish_tracks(spark, ListeningModel(spark, source_dir))
    return _read(spark, "track_artists", _out(spark, source_dir))


def _publish_artists(spark: SparkSession, m: ListeningModel) -> None:
    wide = _lineage_cut(spark, m.artists_with_genres)
    _publish(spark, {"artists": wide.select(*entities.ARTIST_COLUMNS),
                     "artist_genres": entities.artist_genres(wide)}, _out(spark, m.source_dir))


def build_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``artists`` and ``artist_genres``; return ``artists``."""
    _publish_artists(spark, ListeningModel(spark, source_dir))
    return _read(spark, "artists", _out(spark, source_dir))


def build_artist_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``artists`` and ``artist_genres``; return ``artist_genres``."""
    _publish_artists(spark, ListeningModel(spark, source_dir))
    return _read(spark, "artist_genres", _out(spark, source_dir))


def _publish_albums(spark: SparkSession, m: ListeningModel) -> None:
    wide = _lineage_cut(spark, m.albums_with_artists)
    _publish(spark, {"albums": wide.select(*entities.ALBUM_COLUMNS),
                     "album_artists": entities.album_artists(wide)}, _out(spark, m.source_dir))


def build_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``albums`` and ``album_artists``; return ``albums``."""
    _publish_albums(spark, ListeningModel(spark, source_dir))
    return _read(spark, "albums", _out(spark, source_dir))


def build_album_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``albums`` and ``album_artists``; return ``album_artists``."""
    _publish_albums(spark, ListeningModel(spark, source_dir))
    return _read(spark, "album_artists", _out(spark, source_dir))


def build_audio_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``audio_features``: the current feature record of every played track."""
    m = ListeningModel(spark, source_dir)
    _publish(spark, {"audio_features": m.audio_features}, _out(spark, source_dir))
    return _read(spark, "audio_features", _out(spark, source_dir))


def build_artist_audio_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``artist_audio_features``: mean profile per artist over featured credits."""
    m = ListeningModel(spark, source_dir)
    _publish(spark, {"artist_audio_features": m.artist_audio_features}, _out(spark, source_dir))
    return _read(spark, "artist_audio_features", _out(spark, source_dir))


def build_album_audio_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``album_audio_features``: mean profile per album over featured played tracks."""
    m = ListeningModel(spark, source_dir)
    _publish(spark, {"album_audio_features": m.album_audio_features}, _out(spark, source_dir))
    return _read(spark, "album_audio_features", _out(spark, source_dir))


def refresh_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                   tz: str = DEFAULT_TZ, plays: DataFrame | None = None) -> DataFrame:
    """Rebuild all eleven tables in dependency order and report their row counts.

    The catalogue tables come from ``source_dir``; the plays too, unless
    ``plays`` is given (for instance read from export files with
    :func:`encore.sources.exports.read_export_folder`).
    """
    out_dir = out_dir or model_dir(spark, source_dir)
    write_tables(Sources(spark, source_dir), out_dir, tz, plays)
    counts = [(name, _read(spark, name, out_dir).count()) for name in TABLE_ORDER]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def write_tables(src, out_dir: str, tz: str = DEFAULT_TZ, plays: DataFrame | None = None) -> None:
    """Write all eleven tables below ``out_dir``, and ``track_totals`` of every played track, resolved or not.

    ``src`` has the catalogue tables, and the plays unless they are given, as attributes.

    The play log is scanned twice in all: once for the ts-ordered raw history
    and once from that table for the clean history. Every later table is built
    from the tables already written in this run, so each stage reads compact,
    pruned Parquet rather than recomputing its inputs.
    """
    history = src.plays if plays is None else plays
    spark = history.sparkSession
    _publish(spark, {"raw_history": raw_op(history).orderBy("ts")}, out_dir)
    raw = _read(spark, "raw_history", out_dir)
    clean = clean_from_raw(raw, tz)
    _publish(spark, {"clean_history": clean}, out_dir)
    clean = _read(spark, "clean_history", out_dir, clean.columns)

    _publish(spark, {"track_totals": entities.track_listening_stats(clean)}, out_dir)
    stats = _read(spark, "track_totals", out_dir)
    played = _lineage_cut(spark, entities.played_tracks(stats, current_records(slim_track_records(src.track_catalog))))
    _publish(spark, {"tracks": entities.tracks_table(played),
                     "track_artists": entities.track_artists(played)}, out_dir)

    wide_artists = _lineage_cut(spark, entities.artists_table(
        played, current_records(src.artist_catalog)))
    _publish(spark, {"artists": wide_artists.select(*entities.ARTIST_COLUMNS),
                     "artist_genres": entities.artist_genres(wide_artists)}, out_dir)

    wide_albums = _lineage_cut(spark, entities.albums_table(
        played, current_records(slim_album_records(src.album_catalog))))
    _publish(spark, {"albums": wide_albums.select(*entities.ALBUM_COLUMNS),
                     "album_artists": entities.album_artists(wide_albums)}, out_dir)

    tracks = _read(spark, "tracks", out_dir)
    _publish(spark, {"audio_features": profiles.audio_features_table(
        tracks, current_records(src.feature_catalog))}, out_dir)
    features = _read(spark, "audio_features", out_dir)
    _publish(spark, {
        "artist_audio_features": profiles.artist_audio_features(
            _read(spark, "track_artists", out_dir), features, _read(spark, "artists", out_dir)),
        "album_audio_features": profiles.album_audio_features(tracks, features),
    }, out_dir)


def refresh_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry point: rebuild the eleven tables into the model folder; one row per table."""
    return refresh_tables(spark, source_dir)
