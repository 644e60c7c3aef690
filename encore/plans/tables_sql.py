"""Reference SQL (DuckDB dialect) for the analysis tables.

Each constant computes one table straight from the source tables, registered
as views under their own names. They are written join-first and row-by-row,
independently of the Spark plans, and serve as test oracles.
"""

# Music plays with track id and New York wall time of ts.
MUSIC_CTE = """
music AS (
  SELECT *, string_split(track_uri, ':')[3] AS track_id,
         timezone('America/New_York', strptime(ts, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC') AS local_dt
  FROM plays WHERE track_uri IS NOT NULL
)"""

# Latest record per id of each catalogue.
CURRENT_CTES = """
track_cur AS (SELECT * FROM track_catalog
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
artist_cur AS (SELECT * FROM artist_catalog
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
album_cur AS (SELECT * FROM album_catalog
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
feature_cur AS (SELECT * FROM feature_catalog
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"""

# The tables, join-first: every play joined before aggregating.
MODEL_CTES = f"""WITH {MUSIC_CTE},{CURRENT_CTES},
tracks AS (
  SELECT any_value(c.name) AS name, any_value(c.album.id) AS album_id,
         any_value(c.popularity) AS popularity, any_value(c.disc_number) AS disc_number,
         any_value(c.track_number) AS track_number, m.track_id,
         any_value(c.explicit) AS explicit, any_value(c.external_urls.web) AS external_urls,
         any_value(c.duration_ms) AS duration_ms, min(m.local_dt::DATE) AS discovery_date,
         sum(m.ms_played)::BIGINT AS ms_played
  FROM music m JOIN track_cur c ON c.id = m.track_id
  GROUP BY m.track_id
),
track_artists AS (
  SELECT track_id, artist_id FROM (
    SELECT t.track_id, unnest(list_transform(c.artists, lambda x: x.id)) AS artist_id
    FROM tracks t JOIN track_cur c ON c.id = t.track_id)
  WHERE artist_id IS NOT NULL
),
artists AS (
  SELECT any_value(a.name) AS name, any_value(a.popularity) AS popularity, ta.artist_id,
         any_value(a.external_urls.web) AS external_urls,
         any_value(a.followers.total) AS followers,
         min(m.local_dt::DATE) AS discovery_date, sum(m.ms_played)::BIGINT AS ms_played
  FROM music m JOIN track_artists ta ON ta.track_id = m.track_id
  JOIN artist_cur a ON a.id = ta.artist_id
  GROUP BY ta.artist_id
),
artist_genres AS (
  SELECT artist_id, genre FROM (
    SELECT ar.artist_id, unnest(a.genres) AS genre
    FROM artists ar JOIN artist_cur a ON a.id = ar.artist_id)
  WHERE genre IS NOT NULL
),
albums AS (
  SELECT any_value(b.name) AS name, any_value(b.album_type) AS type,
         any_value(b.total_tracks) AS num_tracks, t.album_id,
         any_value(b.external_urls.web) AS external_urls, any_value(b.popularity) AS popularity,
         any_value(b.images[len(b.images)].url) AS images,
         any_value(b.release_date) AS release_date,
         any_value(b.release_date_precision) AS release_date_precision,
         min(m.local_dt::DATE) AS discovery_date,
         any_value(CASE WHEN b.release_date_precision = 'year' THEN b.release_date
                        WHEN b.release_date_precision IN ('month', 'day')
                        THEN string_split(b.release_date, '-')[1] END) AS release_year,
         any_value(CASE WHEN b.release_date_precision IN ('month', 'day')
                        THEN string_split(b.release_date, '-')[2] END) AS release_month,
         any_value(CASE WHEN b.release_date_precision = 'day'
                        THEN string_split(b.release_date, '-')[3] END) AS release_day,
         sum(m.ms_played)::BIGINT AS ms_played
  FROM music m JOIN tracks t ON t.track_id = m.track_id
  JOIN album_cur b ON b.id = t.album_id
  GROUP BY t.album_id
),
album_artists AS (
  SELECT album_id, artist_id FROM (
    SELECT al.album_id, unnest(list_transform(b.artists, lambda x: x.id)) AS artist_id
    FROM albums al JOIN album_cur b ON b.id = al.album_id)
  WHERE artist_id IS NOT NULL
),
audio_features AS (
  SELECT t.track_id, f.acousticness, f.analysis_url, f.danceability, f.duration_ms, f.energy,
         f.instrumentalness, f.key, f.liveness, f.loudness, f.mode, f.speechiness, f.tempo,
         f.time_signature, f.valence
  FROM tracks t JOIN feature_cur f ON f.id = t.track_id
)
"""

def not_nan(expr: str) -> str:
    """The value as DOUBLE with every NaN bit pattern turned into NULL."""
    return f"CASE WHEN {expr}::VARCHAR ILIKE '%nan%' THEN NULL ELSE {expr}::DOUBLE END"


_MEANS = ", ".join(
    f"avg({not_nan(f'f.{m}')}) AS {m}"
    for m in ["acousticness", "danceability", "duration_ms", "energy", "instrumentalness",
              "key", "liveness", "loudness", "mode", "speechiness", "tempo",
              "time_signature", "valence"])

RAW_HISTORY_SQL = f"""WITH {MUSIC_CTE}
SELECT ts, username, platform, ms_played, conn_country, ip_addr, user_agent, track_name,
       artist_name, album_name, reason_start, reason_end, shuffle, skipped, offline,
       offline_timestamp, incognito_mode, source_file, track_id
FROM music"""

CLEAN_HISTORY_SQL = f"""WITH {MUSIC_CTE}
SELECT CASE WHEN contains(platform, 'iPhone') THEN 'iPhone'
            WHEN contains(platform, 'OS X') OR contains(platform, 'osx')
              OR contains(platform, 'Windows') THEN 'Laptop'
            WHEN contains(platform, 'samsung') THEN 'TV'
            WHEN contains(platform, 'sonos') THEN 'Sonos'
            ELSE platform END AS platform,
       ms_played, track_name, artist_name, album_name, reason_start, reason_end, shuffle,
       source_file, track_id, local_dt AS datetime, local_dt::DATE AS stream_date,
       strftime(local_dt, '%H:%M:%S') AS stream_time, year(local_dt)::INTEGER AS stream_year,
       month(local_dt)::INTEGER AS stream_month, day(local_dt)::INTEGER AS stream_day
FROM music"""

TRACK_LISTENING_STATS_SQL = f"""WITH {MUSIC_CTE}
SELECT track_id, sum(ms_played)::BIGINT AS ms_played, count(*)::BIGINT AS plays,
       min(local_dt::DATE) AS discovery_date
FROM music GROUP BY track_id"""

TRACKS_TABLE_SQL = MODEL_CTES + "SELECT * FROM tracks"
TRACK_ARTISTS_SQL = MODEL_CTES + "SELECT * FROM track_artists"
ARTISTS_TABLE_SQL = MODEL_CTES + "SELECT * FROM artists"
ARTIST_GENRES_SQL = MODEL_CTES + "SELECT * FROM artist_genres"
ALBUMS_TABLE_SQL = MODEL_CTES + "SELECT * FROM albums"
ALBUM_ARTISTS_SQL = MODEL_CTES + "SELECT * FROM album_artists"
AUDIO_FEATURES_TABLE_SQL = MODEL_CTES + "SELECT * FROM audio_features"
ARTIST_AUDIO_FEATURES_SQL = MODEL_CTES + f"""
SELECT ta.artist_id, {_MEANS}
FROM track_artists ta JOIN audio_features f ON f.track_id = ta.track_id
WHERE ta.artist_id IN (SELECT artist_id FROM artists)
GROUP BY ta.artist_id"""
ALBUM_AUDIO_FEATURES_SQL = MODEL_CTES + f"""
SELECT t.album_id, {_MEANS}
FROM tracks t JOIN audio_features f ON f.track_id = t.track_id
WHERE t.album_id IS NOT NULL
GROUP BY t.album_id"""
REFRESH_ALL_TABLES_SQL = MODEL_CTES + """
SELECT 'raw_history' AS table_name, count(*)::BIGINT AS row_count FROM music
UNION ALL SELECT 'clean_history', count(*)::BIGINT FROM music
UNION ALL SELECT 'tracks', count(*)::BIGINT FROM tracks
UNION ALL SELECT 'track_artists', count(*)::BIGINT FROM track_artists
UNION ALL SELECT 'artists', count(*)::BIGINT FROM artists
UNION ALL SELECT 'artist_genres', count(*)::BIGINT FROM artist_genres
UNION ALL SELECT 'albums', count(*)::BIGINT FROM albums
UNION ALL SELECT 'album_artists', count(*)::BIGINT FROM album_artists
UNION ALL SELECT 'audio_features', count(*)::BIGINT FROM audio_features
UNION ALL SELECT 'artist_audio_features', count(*)::BIGINT FROM (
  SELECT DISTINCT ta.artist_id FROM track_artists ta
  JOIN audio_features f ON f.track_id = ta.track_id
  WHERE ta.artist_id IN (SELECT artist_id FROM artists))
UNION ALL SELECT 'album_audio_features', count(*)::BIGINT FROM (
  SELECT DISTINCT t.album_id FROM tracks t JOIN audio_features f ON f.track_id = t.track_id
  WHERE t.album_id IS NOT NULL)"""
