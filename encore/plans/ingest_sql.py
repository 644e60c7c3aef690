"""Reference SQL (DuckDB dialect) for ingestion, lookups and catalogue upserts.

Uses DuckDB's own JSON functions, independent of the Spark VARIANT path, over
the source tables registered as views under their own names. Test oracles.
"""

from encore.plans.tables_sql import MODEL_CTES
from encore.schemas import EXPORT_RECORD_FIELDS

_DUCK_FITS = {"string": ("VARCHAR",), "bigint": ("BIGINT", "UBIGINT"), "boolean": ("BOOLEAN",)}


def _typed(name: str, t: str) -> str:
    fits = ", ".join(f"'{x}'" for x in _DUCK_FITS[t])
    value = f"rec->>'$.{name}'" if t == "string" else f"(rec->>'$.{name}')::{t.upper()}"
    return f"CASE WHEN json_type(rec, '$.{name}') IN ({fits}) THEN {value} END AS {name}"


def _misfit(name: str, t: str) -> str:
    fits = ", ".join(f"'{x}'" for x in _DUCK_FITS[t] + ("NULL",))
    return f"coalesce(json_type(rec, '$.{name}') NOT IN ({fits}), false)"


_FIELDS = [(n, t.simpleString()) for n, t in EXPORT_RECORD_FIELDS]

PARSE_CTES = f"""
files AS (
  SELECT file_id, username, file_name,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                        lambda e: json_type(e) = 'OBJECT')), true) END, false) AS ok,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN body END AS body
  FROM export_files
),
raw AS (
  SELECT file_id, file_name, unnest(json_extract(body, '$[*]')) AS rec,
         unnest(generate_series(0, json_array_length(body)::BIGINT - 1)) AS record_index
  FROM files WHERE ok AND json_array_length(body) > 0
),
typed AS (
  SELECT file_id, record_index::INTEGER AS record_index, {", ".join(_typed(n, t) for n, t in _FIELDS)},
         file_name AS source_file,
         ({" OR ".join(_misfit(n, t) for n, t in _FIELDS)}) AS misfit
  FROM raw
),
judged AS (
  SELECT *, CASE
    WHEN ts IS NULL OR NOT regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z')
      OR try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') IS NULL THEN 'bad_ts'
    WHEN misfit THEN 'bad_type'
    WHEN track_uri IS NOT NULL AND len(string_split(track_uri, ':')) < 3 THEN 'bad_uri'
  END AS reason
  FROM typed
),
landing AS (
  SELECT file_id, record_index, {", ".join(n for n, _ in _FIELDS)}, source_file
  FROM judged WHERE reason IS NULL
)"""

INGEST_EXPORT_FILES_SQL = f"WITH {PARSE_CTES}\nSELECT * FROM landing"

EXPORT_QUARANTINE_SQL = f"""WITH {PARSE_CTES}
SELECT file_id, NULL::INTEGER AS record_index, 'bad_json' AS reason FROM files WHERE NOT ok
UNION ALL
SELECT file_id, record_index, reason FROM judged WHERE reason IS NOT NULL"""

_IDENTITY = ["username", "ts", "track_uri", "episode_uri", "ms_played"]
_ID_MATCH = " AND ".join(f"p.{c} IS NOT DISTINCT FROM l.{c}" for c in _IDENTITY)
_PLAY_COLUMNS = [n for n, _ in _FIELDS] + ["source_file"]

EXPORT_INGEST_AUDIT_SQL = f"""WITH {PARSE_CTES}
SELECT f.file_id, f.username, f.ok AS parsed,
       (CASE WHEN f.ok THEN json_array_length(f.body) ELSE 0 END)::BIGINT AS records,
       (SELECT count(*) FROM landing l WHERE l.file_id = f.file_id)::BIGINT AS accepted,
       (SELECT count(*) FROM judged j WHERE j.file_id = f.file_id AND j.reason IS NOT NULL)::BIGINT AS rejected,
       (SELECT count(*) FROM landing l WHERE l.file_id = f.file_id
          AND EXISTS (SELECT 1 FROM plays p WHERE {_ID_MATCH}))::BIGINT AS known,
       (SELECT min(ts) FROM landing l WHERE l.file_id = f.file_id) AS first_ts,
       (SELECT max(ts) FROM landing l WHERE l.file_id = f.file_id) AS last_ts
FROM files f"""

APPEND_NEW_EXPORTS_SQL = f"""WITH {PARSE_CTES},
fresh AS (
  SELECT * FROM landing l WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE {_ID_MATCH})
  QUALIFY row_number() OVER (PARTITION BY {", ".join(_IDENTITY)} ORDER BY file_id, record_index) = 1
)
SELECT {", ".join(_PLAY_COLUMNS)} FROM plays
UNION ALL
SELECT {", ".join(_PLAY_COLUMNS)} FROM fresh"""

# Successful responses per endpoint, one row per non-null element with its position.
DECODE_CTES = """
ok AS (SELECT * FROM catalog_responses WHERE status = 200),
elems AS (
  SELECT response_id, endpoint, fetched_at,
         unnest(CAST(json_extract(body, '$.' || replace(endpoint, '-', '_')) AS JSON[])) AS e,
         unnest(generate_series(0, json_array_length(body, '$.' || replace(endpoint, '-', '_'))::BIGINT - 1)) AS position
  FROM ok
),
present AS (SELECT * FROM elems WHERE json_type(e) = 'OBJECT')"""

DECODE_CATALOG_RESPONSES_SQL = f"""WITH {DECODE_CTES}
SELECT response_id, position::INTEGER AS position, endpoint, e->>'$.id' AS id,
       CASE WHEN endpoint = 'audio-features' THEN NULL ELSE e->>'$.name' END AS name,
       fetched_at
FROM present"""


def _upsert_sql(table: str, endpoint: str, columns: str, decoded: str) -> str:
    return f"""WITH {DECODE_CTES},
fresh AS (SELECT {decoded} FROM present WHERE endpoint = '{endpoint}'),
cand AS (SELECT *, 0 AS src FROM {table} UNION ALL BY NAME SELECT *, 1 AS src FROM fresh)
SELECT {columns} FROM cand
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, src DESC) = 1"""


_TRACK_COLS = ("id, fetched_at, name, album, artists, popularity, disc_number, track_number, "
               "explicit, duration_ms, external_urls")
UPSERT_TRACK_CATALOG_SQL = _upsert_sql("track_catalog", "tracks", _TRACK_COLS, """
  e->>'$.id' AS id, fetched_at, e->>'$.name' AS name,
  json_transform(e->'$.album', '{"id": "VARCHAR", "name": "VARCHAR", "album_type": "VARCHAR"}') AS album,
  json_transform(e->'$.artists', '[{"id": "VARCHAR", "name": "VARCHAR"}]') AS artists,
  (e->>'$.popularity')::BIGINT AS popularity, (e->>'$.disc_number')::BIGINT AS disc_number,
  (e->>'$.track_number')::BIGINT AS track_number, (e->>'$.explicit')::BOOLEAN AS explicit,
  (e->>'$.duration_ms')::BIGINT AS duration_ms,
  json_transform(e->'$.external_urls', '{"web": "VARCHAR"}') AS external_urls""")

UPSERT_ARTIST_CATALOG_SQL = _upsert_sql(
    "artist_catalog", "artists", "id, fetched_at, name, popularity, followers, genres, external_urls", """
  e->>'$.id' AS id, fetched_at, e->>'$.name' AS name, (e->>'$.popularity')::BIGINT AS popularity,
  json_transform(e->'$.followers', '{"total": "BIGINT"}') AS followers,
  json_transform(e->'$.genres', '["VARCHAR"]') AS genres,
  json_transform(e->'$.external_urls', '{"web": "VARCHAR"}') AS external_urls""")

UPSERT_ALBUM_CATALOG_SQL = _upsert_sql(
    "album_catalog", "albums",
    "id, fetched_at, name, album_type, total_tracks, popularity, images, release_date, "
    "release_date_precision, artists, label, external_urls", """
  e->>'$.id' AS id, fetched_at, e->>'$.name' AS name, e->>'$.album_type' AS album_type,
  (e->>'$.total_tracks')::BIGINT AS total_tracks, (e->>'$.popularity')::BIGINT AS popularity,
  json_transform(e->'$.images', '[{"url": "VARCHAR", "height": "BIGINT", "width": "BIGINT"}]') AS images,
  e->>'$.release_date' AS release_date, e->>'$.release_date_precision' AS release_date_precision,
  json_transform(e->'$.artists', '[{"id": "VARCHAR", "name": "VARCHAR"}]') AS artists,
  e->>'$.label' AS label, json_transform(e->'$.external_urls', '{"web": "VARCHAR"}') AS external_urls""")

_FEATURE_DOUBLES = ["acousticness", "danceability", "energy", "instrumentalness", "liveness",
                    "speechiness", "valence"]
UPSERT_FEATURE_CATALOG_SQL = _upsert_sql(
    "feature_catalog", "audio-features",
    "id, fetched_at, " + ", ".join(_FEATURE_DOUBLES)
    + ", key, mode, time_signature, tempo, loudness, duration_ms, analysis_url",
    "e->>'$.id' AS id, fetched_at, "
    + ", ".join(f"(e->>'$.{c}')::DOUBLE AS {c}" for c in _FEATURE_DOUBLES)
    + ", (e->>'$.key')::BIGINT AS key, (e->>'$.mode')::BIGINT AS mode,"
      " (e->>'$.time_signature')::BIGINT AS time_signature, (e->>'$.tempo')::DOUBLE AS tempo,"
      " (e->>'$.loudness')::DOUBLE AS loudness, (e->>'$.duration_ms')::BIGINT AS duration_ms,"
      " e->>'$.analysis_url' AS analysis_url")

# Needed lookup keys per endpoint.
KEYS_CTE = """,
needed AS (
  SELECT DISTINCT 'tracks' AS endpoint, track_id AS id FROM music
  UNION SELECT 'audio-features', track_id FROM tracks
  UNION SELECT 'albums', album_id FROM tracks WHERE album_id IS NOT NULL
  UNION SELECT 'artists', artist_id FROM track_artists
)"""

RESUME_LOOKUP_KEYS_SQL = MODEL_CTES.rstrip() + KEYS_CTE + """,
done AS (SELECT DISTINCT endpoint, unnest(string_split(requested_ids, ',')) AS id
         FROM catalog_responses WHERE status = 200)
SELECT endpoint, id FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.endpoint = n.endpoint AND d.id = n.id)"""

# Every needed key with the plays it involves and whether its catalogue has it.
INVOLVEMENT_CTE = """,
tstats AS (SELECT track_id, count(*) AS plays, sum(ms_played) AS ms FROM music GROUP BY track_id),
inv AS (
  SELECT 'track' AS kind, track_id AS id, plays, ms,
         track_id IN (SELECT id FROM track_catalog) AS resolved FROM tstats
  UNION ALL
  SELECT 'features', t.track_id, s.plays, s.ms, t.track_id IN (SELECT id FROM feature_catalog)
  FROM tracks t JOIN tstats s ON s.track_id = t.track_id
  UNION ALL
  SELECT 'album', t.album_id, sum(s.plays), sum(s.ms), t.album_id IN (SELECT id FROM album_catalog)
  FROM tracks t JOIN tstats s ON s.track_id = t.track_id WHERE t.album_id IS NOT NULL
  GROUP BY t.album_id
  UNION ALL
  SELECT 'artist', ta.artist_id, sum(s.plays), sum(s.ms), ta.artist_id IN (SELECT id FROM artist_catalog)
  FROM track_artists ta JOIN tstats s ON s.track_id = ta.track_id GROUP BY ta.artist_id
)"""

UNRESOLVED_KEYS_SQL = MODEL_CTES.rstrip() + INVOLVEMENT_CTE + """
SELECT kind, id, plays::BIGINT AS plays, ms::BIGINT AS ms_played FROM inv WHERE NOT resolved"""

CATALOG_COVERAGE_SQL = MODEL_CTES.rstrip() + INVOLVEMENT_CTE + """,
kinds AS (SELECT unnest(['track', 'album', 'artist', 'features']) AS kind),
per AS (SELECT kind, count(*) AS nk, count(*) FILTER (WHERE NOT resolved) AS uk,
               sum(ms) AS nm, coalesce(sum(ms) FILTER (WHERE NOT resolved), 0) AS um
        FROM inv GROUP BY kind)
SELECT k.kind, coalesce(nk, 0)::BIGINT AS needed_keys, coalesce(uk, 0)::BIGINT AS unresolved_keys,
       coalesce(nm, 0)::BIGINT AS needed_ms, coalesce(um, 0)::BIGINT AS unresolved_ms,
       CASE WHEN coalesce(nm, 0) <> 0 THEN 1 - coalesce(um, 0) / nm END AS resolved_share
FROM kinds k LEFT JOIN per p ON p.kind = k.kind"""
