"""Declared schemas of the source tables, export records and lookup responses.

Reading with these schemas skips inference scans and fixes the types the rest
of the model relies on.
"""

from pyspark.sql import types as T

S, L, B, D, I = T.StringType(), T.LongType(), T.BooleanType(), T.DoubleType(), T.IntegerType()
TS = T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Fields of one play as the history export writes them (stored history adds source_file).
EXPORT_RECORD_FIELDS = [
    ("ts", S), ("username", S), ("platform", S), ("ms_played", L), ("conn_country", S),
    ("ip_addr", S), ("user_agent", S), ("track_name", S), ("artist_name", S),
    ("album_name", S), ("track_uri", S), ("episode_name", S), ("episode_show_name", S),
    ("episode_uri", S), ("reason_start", S), ("reason_end", S), ("shuffle", B),
    ("skipped", B), ("offline", B), ("offline_timestamp", L), ("incognito_mode", B),
]
EXPORT_RECORD = _struct(*EXPORT_RECORD_FIELDS)
PLAYS = _struct(*EXPORT_RECORD_FIELDS, ("source_file", S))

# Podcast columns dropped from the raw history, and identifying or unused
# columns dropped from the clean history.
EPISODE_COLUMNS = ["episode_name", "episode_show_name", "episode_uri", "track_uri"]
PRIVATE_COLUMNS = [
    "ts", "username", "conn_country", "ip_addr", "user_agent",
    "offline", "skipped", "offline_timestamp", "incognito_mode",
]

EXPORT_FILES = _struct(("file_id", L), ("username", S), ("file_name", S),
                       ("received_at", TS), ("body", S))

ID_NAME = _struct(("id", S), ("name", S))
WEB_URL = _struct(("web", S))

TRACK_CATALOG = _struct(
    ("id", S), ("fetched_at", TS), ("name", S),
    ("album", _struct(("id", S), ("name", S), ("album_type", S))),
    ("artists", T.ArrayType(ID_NAME)), ("popularity", L), ("disc_number", L),
    ("track_number", L), ("explicit", B), ("duration_ms", L), ("external_urls", WEB_URL),
)
ARTIST_CATALOG = _struct(
    ("id", S), ("fetched_at", TS), ("name", S), ("popularity", L),
    ("followers", _struct(("total", L))), ("genres", T.ArrayType(S)), ("external_urls", WEB_URL),
)
ALBUM_CATALOG = _struct(
    ("id", S), ("fetched_at", TS), ("name", S), ("album_type", S), ("total_tracks", L),
    ("popularity", L), ("images", T.ArrayType(_struct(("url", S), ("height", L), ("width", L)))),
    ("release_date", S), ("release_date_precision", S), ("artists", T.ArrayType(ID_NAME)),
    ("label", S), ("external_urls", WEB_URL),
)
# The thirteen numeric audio measures averaged into profiles, in output order.
FEATURE_MEASURES = [
    "acousticness", "danceability", "duration_ms", "energy", "instrumentalness", "key",
    "liveness", "loudness", "mode", "speechiness", "tempo", "time_signature", "valence",
]
FEATURE_CATALOG = _struct(
    ("id", S), ("fetched_at", TS), ("acousticness", D), ("danceability", D), ("energy", D),
    ("instrumentalness", D), ("liveness", D), ("speechiness", D), ("valence", D), ("key", L),
    ("mode", L), ("time_signature", L), ("tempo", D), ("loudness", D), ("duration_ms", L),
    ("analysis_url", S),
)
# Column order of the audio_features table.
AUDIO_FEATURES_COLUMNS = [
    "track_id", "acousticness", "analysis_url", "danceability", "duration_ms", "energy",
    "instrumentalness", "key", "liveness", "loudness", "mode", "speechiness", "tempo",
    "time_signature", "valence",
]

CATALOG_RESPONSES = _struct(("response_id", L), ("endpoint", S), ("requested_ids", S),
                            ("fetched_at", TS), ("status", I), ("body", S))

CATALOG_SCHEMAS = {
    "track_catalog": TRACK_CATALOG,
    "artist_catalog": ARTIST_CATALOG,
    "album_catalog": ALBUM_CATALOG,
    "feature_catalog": FEATURE_CATALOG,
}
SOURCE_SCHEMAS = {
    "plays": PLAYS,
    "export_files": EXPORT_FILES,
    "catalog_responses": CATALOG_RESPONSES,
    **CATALOG_SCHEMAS,
}


def record_schema(catalog: T.StructType) -> T.StructType:
    """A catalogue schema without ``fetched_at``: the shape of one response element."""
    return T.StructType([f for f in catalog.fields if f.name != "fetched_at"])


# Lookup endpoints: catalogue table, response array field and ids per request.
ENDPOINTS = {
    "tracks": ("track_catalog", "tracks", 50),
    "artists": ("artist_catalog", "artists", 50),
    "albums": ("album_catalog", "albums", 20),
    "audio-features": ("feature_catalog", "audio_features", 100),
}
