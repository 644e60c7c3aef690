"""The eleven analysis tables against join-first DuckDB SQL at sf0.01."""

import pytest

from encore.plans import tables as jobs
from encore.plans import tables_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    ("raw_history", jobs.build_raw_history, sql.RAW_HISTORY_SQL),
    ("clean_history", jobs.build_clean_history, sql.CLEAN_HISTORY_SQL),
    ("tracks", jobs.build_tracks, sql.TRACKS_TABLE_SQL),
    ("track_artists", jobs.build_track_artists, sql.TRACK_ARTISTS_SQL),
    ("artists", jobs.build_artists, sql.ARTISTS_TABLE_SQL),
    ("artist_genres", jobs.build_artist_genres, sql.ARTIST_GENRES_SQL),
    ("albums", jobs.build_albums, sql.ALBUMS_TABLE_SQL),
    ("album_artists", jobs.build_album_artists, sql.ALBUM_ARTISTS_SQL),
    ("audio_features", jobs.build_audio_features, sql.AUDIO_FEATURES_TABLE_SQL),
    ("artist_audio_features", jobs.build_artist_audio_features, sql.ARTIST_AUDIO_FEATURES_SQL),
    ("album_audio_features", jobs.build_album_audio_features, sql.ALBUM_AUDIO_FEATURES_SQL),
    ("refresh_all_tables", jobs.refresh_all_tables, sql.REFRESH_ALL_TABLES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_table_matches_sql(spark, data_dir, scale, name, job, query):
    source = f"{data_dir}/{scale}"
    assert_same(job(spark, source), duck(source), query)
