"""Reference SQL (DuckDB dialect) for the listening reports.

Written per play, without the pre-aggregation the Spark plans use, over the
source tables registered as views under their own names. Test oracles.
"""

from encore.plans.tables_sql import CURRENT_CTES, MODEL_CTES, MUSIC_CTE, not_nan


def name_key(name: str) -> str:
    """A name as it is compared: lower case, single spaces, null when blank."""
    return f"nullif(trim(regexp_replace(lower({name}), '\\s+', ' ', 'g')), '')"


# Music plays with local date parts.
LOCAL_CTE = MUSIC_CTE + """,
loc AS (
  SELECT *, local_dt::DATE AS stream_date, year(local_dt)::INTEGER AS stream_year,
         month(local_dt)::INTEGER AS stream_month
  FROM music
)"""

PLATFORM_CASE = """CASE WHEN contains(platform, 'iPhone') THEN 'iPhone'
            WHEN contains(platform, 'OS X') OR contains(platform, 'osx')
              OR contains(platform, 'Windows') THEN 'Laptop'
            WHEN contains(platform, 'samsung') THEN 'TV'
            WHEN contains(platform, 'sonos') THEN 'Sonos'
            ELSE platform END"""

# Every table CTE plus the local plays.
FULL_CTES = MODEL_CTES.rstrip() + """,
loc AS (
  SELECT *, local_dt::DATE AS stream_date, year(local_dt)::INTEGER AS stream_year,
         month(local_dt)::INTEGER AS stream_month
  FROM music
)
"""

LISTENER_TRACK_STATS_SQL = f"""WITH {LOCAL_CTE}
SELECT username, track_id, sum(ms_played)::BIGINT AS ms_played, count(*)::BIGINT AS plays,
       min(stream_date) AS discovery_date, max(stream_date) AS last_date
FROM loc GROUP BY username, track_id"""

LISTENER_ARTIST_STATS_SQL = FULL_CTES + """
SELECT l.username, ta.artist_id, sum(l.ms_played)::BIGINT AS ms_played, count(*)::BIGINT AS plays,
       min(l.stream_date) AS discovery_date
FROM loc l JOIN track_artists ta ON ta.track_id = l.track_id
GROUP BY l.username, ta.artist_id"""

LISTENER_ALBUM_STATS_SQL = FULL_CTES + """
SELECT l.username, t.album_id, sum(l.ms_played)::BIGINT AS ms_played,
       count(DISTINCT l.track_id)::BIGINT AS tracks, min(l.stream_date) AS discovery_date
FROM loc l JOIN tracks t ON t.track_id = l.track_id
WHERE t.album_id IS NOT NULL
GROUP BY l.username, t.album_id"""

GENRE_LISTENING_TIME_SQL = FULL_CTES + """
SELECT g.genre, sum(a.ms_played)::BIGINT AS ms_played, count(DISTINCT g.artist_id)::BIGINT AS artists
FROM artist_genres g JOIN artists a ON a.artist_id = g.artist_id
GROUP BY g.genre"""

MONTHLY_TOP_TRACKS_SQL = f"""WITH {LOCAL_CTE},
per AS (SELECT username, stream_year, stream_month, track_id, sum(ms_played)::BIGINT AS ms_played
        FROM loc GROUP BY ALL)
SELECT username, stream_year, stream_month, rank::INTEGER AS rank, track_id, ms_played FROM (
  SELECT *, row_number() OVER (PARTITION BY username, stream_year, stream_month
                               ORDER BY ms_played DESC, track_id ASC) AS rank
  FROM per) WHERE rank <= 5"""

MONTHLY_TOP_ARTISTS_SQL = FULL_CTES + """,
per AS (SELECT l.username, l.stream_year, l.stream_month, ta.artist_id,
               sum(l.ms_played)::BIGINT AS ms_played
        FROM loc l JOIN track_artists ta ON ta.track_id = l.track_id GROUP BY ALL)
SELECT username, stream_year, stream_month, rank::INTEGER AS rank, artist_id, ms_played FROM (
  SELECT *, row_number() OVER (PARTITION BY username, stream_year, stream_month
                               ORDER BY ms_played DESC, artist_id ASC) AS rank
  FROM per) WHERE rank <= 5"""

MONTHLY_TOP_ALBUMS_SQL = FULL_CTES + """,
per AS (SELECT l.username, l.stream_year, l.stream_month, t.album_id,
               sum(l.ms_played)::BIGINT AS ms_played
        FROM loc l JOIN tracks t ON t.track_id = l.track_id WHERE t.album_id IS NOT NULL GROUP BY ALL)
SELECT username, stream_year, stream_month, rank::INTEGER AS rank, album_id, ms_played FROM (
  SELECT *, row_number() OVER (PARTITION BY username, stream_year, stream_month
                               ORDER BY ms_played DESC, album_id ASC) AS rank
  FROM per) WHERE rank <= 5"""

MONTHLY_TOP_GENRES_SQL = FULL_CTES + """,
per AS (SELECT l.username, l.stream_year, l.stream_month, g.genre,
               sum(l.ms_played)::BIGINT AS ms_played
        FROM loc l JOIN track_artists ta ON ta.track_id = l.track_id
        JOIN artist_genres g ON g.artist_id = ta.artist_id GROUP BY ALL)
SELECT username, stream_year, stream_month, rank::INTEGER AS rank, genre, ms_played FROM (
  SELECT *, row_number() OVER (PARTITION BY username, stream_year, stream_month
                               ORDER BY ms_played DESC, genre ASC) AS rank
  FROM per) WHERE rank <= 3"""

YEARLY_RECAP_SQL = FULL_CTES + """,
yt AS (SELECT username, stream_year, track_id, sum(ms_played) AS ms FROM loc GROUP BY ALL),
ya AS (SELECT l.username, l.stream_year, ta.artist_id, sum(l.ms_played) AS ms
       FROM loc l JOIN track_artists ta ON ta.track_id = l.track_id GROUP BY ALL),
first AS (SELECT username, track_id, year(min(stream_date))::INTEGER AS y FROM loc GROUP BY ALL),
base AS (SELECT username, stream_year, sum(ms_played)::BIGINT AS ms_played, count(*)::BIGINT AS plays,
                count(DISTINCT track_id)::BIGINT AS tracks FROM loc GROUP BY ALL)
SELECT b.username, b.stream_year, b.ms_played, b.plays, b.tracks,
  (SELECT count(DISTINCT artist_id) FROM ya WHERE ya.username = b.username AND ya.stream_year = b.stream_year)::BIGINT AS artists,
  (SELECT count(*) FROM first f WHERE f.username = b.username AND f.y = b.stream_year)::BIGINT AS new_tracks,
  (SELECT track_id FROM yt WHERE yt.username = b.username AND yt.stream_year = b.stream_year
   ORDER BY ms DESC, track_id ASC LIMIT 1) AS top_track_id,
  (SELECT artist_id FROM ya WHERE ya.username = b.username AND ya.stream_year = b.stream_year
   ORDER BY ms DESC, artist_id ASC LIMIT 1) AS top_artist_id
FROM base b"""

ALBUM_COMPLETION_SQL = FULL_CTES + """,
rec AS (SELECT id AS track_id, album.id AS album_id, duration_ms FROM track_cur WHERE album.id IS NOT NULL),
known AS (SELECT album_id, count(*) AS k FROM rec GROUP BY album_id),
fullp AS (SELECT l.username, r.album_id, r.track_id, count(*) AS n
          FROM loc l JOIN rec r ON r.track_id = l.track_id
          WHERE l.ms_played >= 0.8 * r.duration_ms GROUP BY ALL),
per AS (SELECT username, album_id, count(*) AS full_tracks, min(n) AS mn FROM fullp GROUP BY ALL)
SELECT p.username, p.album_id, p.full_tracks::BIGINT AS full_tracks, b.total_tracks AS num_tracks,
       (CASE WHEN p.full_tracks = b.total_tracks AND k.k = p.full_tracks THEN p.mn ELSE 0 END)::BIGINT
         AS complete_listens
FROM per p JOIN album_cur b ON b.id = p.album_id JOIN known k ON k.album_id = p.album_id"""

DUPLICATE_PLAYS_REPORT_SQL = """
WITH ids AS (SELECT username, ts, track_uri, episode_uri, ms_played, count(*) AS n
             FROM plays GROUP BY ALL)
SELECT i.username, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_plays,
       (sum(n) - count(*))::BIGINT AS repeated_rows,
       coalesce(sum((n - 1) * ms_played), 0)::BIGINT AS repeated_ms,
       (SELECT count(DISTINCT source_file) FROM plays p WHERE p.username IS NOT DISTINCT FROM i.username)::BIGINT AS files
FROM ids i GROUP BY i.username"""

PLATFORM_LISTENING_SHARE_SQL = f"""WITH {LOCAL_CTE},
g AS (SELECT stream_year, {PLATFORM_CASE} AS platform, sum(ms_played)::BIGINT AS ms_played,
             count(*)::BIGINT AS plays FROM loc GROUP BY ALL)
SELECT stream_year, platform, ms_played, plays,
       CASE WHEN sum(ms_played) OVER (PARTITION BY stream_year) <> 0
            THEN ms_played / sum(ms_played) OVER (PARTITION BY stream_year) END AS share
FROM g"""

PLATFORM_MAPPING_REPORT_SQL = f"""WITH {MUSIC_CTE}
SELECT platform, {PLATFORM_CASE} AS simplified, count(*)::BIGINT AS plays,
       count(DISTINCT username)::BIGINT AS listeners
FROM music GROUP BY platform"""

_ALL_MEANS = ", ".join(f"avg({not_nan('f.' + m)}) AS {m}" for m in [
    "acousticness", "danceability", "duration_ms", "energy", "instrumentalness", "key",
    "liveness", "loudness", "mode", "speechiness", "tempo", "time_signature", "valence"])

LISTENER_AUDIO_PROFILE_SQL = FULL_CTES + f"""
SELECT u.username, count(*)::BIGINT AS tracks, {_ALL_MEANS}
FROM (SELECT DISTINCT username, track_id FROM loc) u
JOIN audio_features f ON f.track_id = u.track_id
GROUP BY u.username"""

DISCOVERY_TIMELINE_SQL = FULL_CTES + """,
ft AS (SELECT username, track_id, min(stream_date) AS d FROM loc GROUP BY ALL),
fa AS (SELECT l.username, ta.artist_id, min(l.stream_date) AS d
       FROM loc l JOIN track_artists ta ON ta.track_id = l.track_id GROUP BY ALL),
nt AS (SELECT username, year(d)::INTEGER AS y, month(d)::INTEGER AS m, count(*) AS n FROM ft GROUP BY ALL),
na AS (SELECT username, year(d)::INTEGER AS y, month(d)::INTEGER AS m, count(*) AS n FROM fa GROUP BY ALL)
SELECT coalesce(nt.username, na.username) AS username, coalesce(nt.y, na.y) AS stream_year,
       coalesce(nt.m, na.m) AS stream_month, coalesce(nt.n, 0)::BIGINT AS new_tracks,
       coalesce(na.n, 0)::BIGINT AS new_artists
FROM nt FULL OUTER JOIN na ON nt.username = na.username AND nt.y = na.y AND nt.m = na.m"""

GENRE_AUDIO_PROFILE_SQL = FULL_CTES + f"""
SELECT p.genre, count(*)::BIGINT AS tracks,
       avg({not_nan('f.energy')}) AS energy, avg({not_nan('f.valence')}) AS valence,
       avg({not_nan('f.danceability')}) AS danceability, avg({not_nan('f.tempo')}) AS tempo
FROM (SELECT DISTINCT g.genre, ta.track_id FROM track_artists ta
      JOIN artist_genres g ON g.artist_id = ta.artist_id) p
JOIN audio_features f ON f.track_id = p.track_id
GROUP BY p.genre"""

WEEKLY_TOP_TRACKS_SQL = f"""WITH {LOCAL_CTE},
per AS (SELECT date_trunc('week', stream_date)::DATE AS week_start, track_id,
               count(*)::BIGINT AS streams, count(DISTINCT username)::BIGINT AS listeners
        FROM loc WHERE ms_played >= 30000 GROUP BY ALL)
SELECT week_start, rank::INTEGER AS rank, track_id, streams, listeners FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY streams DESC, track_id ASC) AS rank
  FROM per) WHERE rank <= 50"""

SKIP_RATE_BY_TRACK_SQL = f"""WITH {MUSIC_CTE}
SELECT track_id, count(*)::BIGINT AS plays, count(skipped)::BIGINT AS known,
       count(*) FILTER (WHERE skipped)::BIGINT AS skips,
       CASE WHEN count(skipped) <> 0 THEN (count(*) FILTER (WHERE skipped)) / count(skipped) END AS skip_rate
FROM music GROUP BY track_id"""

LISTENING_CLOCK_SQL = f"""WITH {MUSIC_CTE}
SELECT isodow(local_dt)::INTEGER AS weekday, hour(local_dt)::INTEGER AS hour,
       sum(ms_played)::BIGINT AS ms_played, count(*)::BIGINT AS plays,
       count(DISTINCT username)::BIGINT AS listeners
FROM music GROUP BY ALL"""

DAILY_LISTENING_SQL = f"""WITH {LOCAL_CTE}
SELECT username, stream_date, sum(ms_played)::BIGINT AS ms_played, count(*)::BIGINT AS plays,
       count(DISTINCT track_id)::BIGINT AS tracks
FROM loc GROUP BY username, stream_date"""

LISTENING_SESSIONS_SQL = f"""WITH {MUSIC_CTE},
e AS (SELECT username, track_id, ms_played,
             epoch(strptime(ts, '%Y-%m-%dT%H:%M:%SZ'))::BIGINT AS t FROM music),
f AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY username ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY username ORDER BY t) > 1800 THEN 1 ELSE 0 END AS s
      FROM e),
g AS (SELECT *, sum(s) OVER (PARTITION BY username ORDER BY t
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT username, make_timestamp(min(t) * 1000000) AS session_start,
       make_timestamp(max(t) * 1000000) AS session_end, count(*)::BIGINT AS plays,
       sum(ms_played)::BIGINT AS ms_played, count(DISTINCT track_id)::BIGINT AS tracks
FROM g GROUP BY username, sid"""

LISTENING_STREAKS_SQL = f"""WITH {LOCAL_CTE},
d AS (SELECT DISTINCT username, stream_date FROM loc),
r AS (SELECT username, stream_date,
             stream_date - (row_number() OVER (PARTITION BY username ORDER BY stream_date))::INTEGER AS grp
      FROM d),
runs AS (SELECT username, count(*) AS len, min(stream_date) AS s, max(stream_date) AS e FROM r GROUP BY username, grp)
SELECT username, sum(len)::BIGINT AS active_days,
       arg_min(len, (-len, s))::BIGINT AS longest_streak,
       arg_min(s, (-len, s)) AS streak_start, arg_min(e, (-len, s)) AS streak_end
FROM runs GROUP BY username"""

RELEASE_DECADE_LISTENING_SQL = FULL_CTES + """
SELECT CASE WHEN regexp_full_match(b.release_year, '[0-9]{4}')
            THEN (b.release_year::INTEGER // 10 * 10)::INTEGER END AS decade,
       sum(l.ms_played)::BIGINT AS ms_played, count(*)::BIGINT AS plays,
       count(DISTINCT t.album_id)::BIGINT AS albums
FROM loc l JOIN tracks t ON t.track_id = l.track_id
LEFT JOIN albums b ON b.album_id = t.album_id
GROUP BY 1"""

COUNTRY_LISTENING_TIME_SQL = f"""WITH {LOCAL_CTE}
SELECT conn_country, stream_year, sum(ms_played)::BIGINT AS ms_played, count(*)::BIGINT AS plays,
       count(DISTINCT username)::BIGINT AS listeners
FROM loc GROUP BY conn_country, stream_year"""

LISTENER_MAINSTREAM_SCORE_SQL = FULL_CTES + """
SELECT l.username, sum(l.ms_played)::BIGINT AS weighted_ms,
       CASE WHEN sum(l.ms_played) <> 0 THEN sum(l.ms_played * t.popularity) / sum(l.ms_played) END AS mean_popularity,
       CASE WHEN sum(l.ms_played) <> 0
            THEN sum(CASE WHEN t.explicit THEN l.ms_played ELSE 0 END) / sum(l.ms_played) END AS explicit_share
FROM loc l JOIN tracks t ON t.track_id = l.track_id
GROUP BY l.username"""

_MOOD = ", ".join(
    f"CASE WHEN sum(CASE WHEN {not_nan('f.' + m)} IS NOT NULL THEN l.ms_played END) <> 0 THEN "
    f"sum(l.ms_played * {not_nan('f.' + m)}) / "
    f"sum(CASE WHEN {not_nan('f.' + m)} IS NOT NULL THEN l.ms_played END) END AS {m}"
    for m in ["energy", "valence", "danceability", "tempo"])

MONTHLY_MOOD_PROFILE_SQL = FULL_CTES + f"""
SELECT l.username, l.stream_year, l.stream_month, sum(l.ms_played)::BIGINT AS ms_played, {_MOOD}
FROM loc l JOIN audio_features f ON f.track_id = l.track_id
GROUP BY l.username, l.stream_year, l.stream_month"""

GENRE_DISCOVERY_SQL = FULL_CTES + """,
linked AS (SELECT DISTINCT l.rowid_ AS r, l.username, g.genre, l.stream_date, l.ms_played
           FROM (SELECT *, row_number() OVER () AS rowid_ FROM loc) l
           JOIN track_artists ta ON ta.track_id = l.track_id
           JOIN artist_genres g ON g.artist_id = ta.artist_id)
SELECT username, genre, min(stream_date) AS first_date, sum(ms_played)::BIGINT AS ms_played
FROM linked GROUP BY username, genre"""

LISTENER_COHORT_RETENTION_SQL = f"""WITH {LOCAL_CTE},
um AS (SELECT DISTINCT username, date_trunc('month', stream_date)::DATE AS m FROM loc),
c AS (SELECT username, min(m) AS cm FROM um GROUP BY username),
sizes AS (SELECT cm, count(*) AS n FROM c GROUP BY cm),
lastm AS (SELECT max(m) AS lm FROM um),
grid AS (SELECT s.cm, s.n, unnest(range(0, (date_diff('month', s.cm, lastm.lm) + 1)::BIGINT)) AS k
         FROM sizes s, lastm),
act AS (SELECT c.cm, date_diff('month', c.cm, um.m) AS k, count(*) AS a
        FROM um JOIN c ON c.username = um.username GROUP BY ALL)
SELECT g.cm AS cohort_month, g.k::INTEGER AS month_offset, g.n::BIGINT AS cohort_size,
       coalesce(a.a, 0)::BIGINT AS active
FROM grid g LEFT JOIN act a ON a.cm = g.cm AND a.k = g.k"""

TRACK_LISTENING_STATS_SQL = f"""WITH {LOCAL_CTE}
SELECT track_id, sum(ms_played)::BIGINT AS ms_played, count(*)::BIGINT AS plays,
       min(stream_date) AS discovery_date
FROM loc GROUP BY track_id"""

FEATURE_PLAYLIST_SQL = FULL_CTES + """,
cand AS (SELECT track_id, danceability AS da, energy AS en, valence AS va, tempo AS te
         FROM audio_features
         WHERE danceability IS NOT NULL AND energy IS NOT NULL AND valence IS NOT NULL
           AND tempo IS NOT NULL AND NOT (danceability::VARCHAR ILIKE '%nan%')
           AND NOT (energy::VARCHAR ILIKE '%nan%') AND NOT (valence::VARCHAR ILIKE '%nan%')
           AND NOT (tempo::VARCHAR ILIKE '%nan%')),
s AS (SELECT avg(da) AS mda, stddev_pop(da) AS sda, avg(en) AS men, stddev_pop(en) AS sen,
             avg(va) AS mva, stddev_pop(va) AS sva, avg(te) AS mte, stddev_pop(te) AS ste FROM cand),
d AS (SELECT c.track_id, sqrt(
        (CASE WHEN s.sda > 0 THEN power((c.da - s.mda) / s.sda - (0.7 - s.mda) / s.sda, 2) ELSE 0 END) +
        (CASE WHEN s.sen > 0 THEN power((c.en - s.men) / s.sen - (0.8 - s.men) / s.sen, 2) ELSE 0 END) +
        (CASE WHEN s.sva > 0 THEN power((c.va - s.mva) / s.sva - (0.6 - s.mva) / s.sva, 2) ELSE 0 END) +
        (CASE WHEN s.ste > 0 THEN power((c.te - s.mte) / s.ste - (125.0 - s.mte) / s.ste, 2) ELSE 0 END)
      ) AS distance FROM cand c, s)
SELECT rank::INTEGER AS rank, track_id, distance FROM (
  SELECT *, row_number() OVER (ORDER BY distance, track_id) AS rank FROM d) WHERE rank <= 50"""

LISTENER_SIMILARITY_SQL = FULL_CTES + """,
sets AS (SELECT DISTINCT l.username, ta.artist_id FROM loc l JOIN track_artists ta ON ta.track_id = l.track_id),
sizes AS (SELECT username, count(*) AS n FROM sets GROUP BY username),
inter AS (SELECT a.username AS u, b.username AS v, count(*) AS shared
          FROM sets a JOIN sets b ON a.artist_id = b.artist_id AND a.username <> b.username
          GROUP BY ALL),
scored AS (SELECT i.u, i.v, i.shared, i.shared / (su.n + sv.n - i.shared) AS similarity
           FROM inter i JOIN sizes su ON su.username = i.u JOIN sizes sv ON sv.username = i.v)
SELECT u AS username, rank::INTEGER AS rank, v AS other, similarity, shared::BIGINT AS shared FROM (
  SELECT *, row_number() OVER (PARTITION BY u ORDER BY similarity DESC, v ASC) AS rank FROM scored)
WHERE rank <= 10"""

TRACK_COOCCURRENCE_SQL = f"""WITH {LOCAL_CTE},
days AS (SELECT DISTINCT username, stream_date, track_id FROM loc),
pairs AS (SELECT a.track_id AS t, b.track_id AS o, count(*) AS together
          FROM days a JOIN days b ON a.username = b.username AND a.stream_date = b.stream_date
           AND a.track_id <> b.track_id
          GROUP BY ALL)
SELECT t AS track_id, rank::INTEGER AS rank, o AS other_track_id, together::BIGINT AS together FROM (
  SELECT *, row_number() OVER (PARTITION BY t ORDER BY together DESC, o ASC) AS rank FROM pairs)
WHERE rank <= 10"""

ARTIST_COOCCURRENCE_SQL = FULL_CTES + """,
heard AS (SELECT DISTINCT l.username, l.stream_date, ta.artist_id
          FROM loc l JOIN track_cur c ON c.id = l.track_id
          JOIN (SELECT id, unnest(list_transform(artists, lambda x: x.id)) AS artist_id FROM track_cur) ta
            ON ta.id = l.track_id
          WHERE ta.artist_id IS NOT NULL),
pairs AS (SELECT a.artist_id AS t, b.artist_id AS o, count(*) AS together
          FROM heard a JOIN heard b ON a.username = b.username AND a.stream_date = b.stream_date
           AND a.artist_id <> b.artist_id
          GROUP BY ALL)
SELECT t AS artist_id, rank::INTEGER AS rank, o AS other_artist_id, together::BIGINT AS together FROM (
  SELECT *, row_number() OVER (PARTITION BY t ORDER BY together DESC, o ASC) AS rank FROM pairs)
WHERE rank <= 10"""

SESSION_PLATFORM_MIX_SQL = f"""WITH {MUSIC_CTE},
e AS (SELECT username, ms_played, {PLATFORM_CASE} AS platform,
             epoch(strptime(ts, '%Y-%m-%dT%H:%M:%SZ'))::BIGINT AS t FROM music),
f AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY username ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY username ORDER BY t) > 1800 THEN 1 ELSE 0 END AS s
      FROM e),
g AS (SELECT *, sum(s) OVER (PARTITION BY username ORDER BY t
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f),
h AS (SELECT *, min(t) OVER (PARTITION BY username, sid) AS st FROM g),
per AS (SELECT username, st, platform, count(*)::BIGINT AS plays, sum(ms_played)::BIGINT AS ms_played
        FROM h GROUP BY username, st, platform)
SELECT username, make_timestamp(st * 1000000) AS session_start, platform, plays, ms_played,
       CASE WHEN sum(ms_played) OVER (PARTITION BY username, st) <> 0
            THEN ms_played / sum(ms_played) OVER (PARTITION BY username, st) END AS share
FROM per"""

LISTENER_GENRE_DIVERSITY_SQL = FULL_CTES + """,
per AS (SELECT l.username, l.stream_year, g.genre, sum(l.ms_played)::BIGINT AS t
        FROM loc l JOIN track_artists ta ON ta.track_id = l.track_id
        JOIN artist_genres g ON g.artist_id = ta.artist_id GROUP BY ALL),
tot AS (SELECT username, stream_year, sum(t)::BIGINT AS total FROM per GROUP BY ALL)
SELECT username, stream_year, any_value(total) AS ms_played, count(*) FILTER (t > 0) AS genres,
       sum(CASE WHEN t > 0 THEN -(t / total) * ln(t / total) END) AS entropy
FROM per JOIN tot USING (username, stream_year) GROUP BY username, stream_year"""

# Counts the plays that cover each piece between neighbouring starts and ends.
SIMULTANEOUS_PLAYS_SQL = """WITH p AS (
  SELECT row_number() OVER () AS n, username, platform, e - ms_played AS s, e FROM (
    SELECT DISTINCT * EXCLUDE (source_file), epoch_ms(strptime(ts, '%Y-%m-%dT%H:%M:%SZ')) AS e FROM plays)
  WHERE ms_played > 0),
pts AS (SELECT username, s AS t FROM p UNION SELECT username, e FROM p),
pieces AS (SELECT username, t, lead(t) OVER (PARTITION BY username ORDER BY t) AS t2 FROM pts),
busy AS (SELECT i.username, i.t, i.t2, count(*) AS running
         FROM pieces i JOIN p ON p.username = i.username AND p.s <= i.t AND p.e > i.t
         WHERE i.t2 IS NOT NULL GROUP BY ALL HAVING count(*) >= 2),
marked AS (SELECT *, CASE WHEN lag(t2) OVER w = t THEN 0 ELSE 1 END AS new FROM busy
           WINDOW w AS (PARTITION BY username ORDER BY t)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY username ORDER BY t) AS k FROM marked),
spans AS (SELECT username, min(t) AS a, max(t2) AS b, max(running) AS peak FROM numbered
          GROUP BY username, k HAVING max(t2) - min(t) > 2000)
SELECT username, make_timestamp(a * 1000) AS overlap_start, make_timestamp(b * 1000) AS overlap_end,
       count(DISTINCT n) AS plays, any_value(peak) AS peak, count(DISTINCT platform) AS platforms
FROM spans JOIN p USING (username) WHERE s < b AND e > a GROUP BY username, a, b"""

RECOVER_UNRESOLVED_PLAYS_SQL = f"""WITH {MUSIC_CTE},{CURRENT_CTES},
lost AS (SELECT track_uri, track_name, artist_name, album_name, count(*) AS plays,
                sum(ms_played)::BIGINT AS ms_played
         FROM music WHERE track_id NOT IN (SELECT id FROM track_catalog) GROUP BY ALL),
keyed AS (SELECT *, row_number() OVER () AS n, {name_key("track_name")} AS tk,
                 {name_key("artist_name")} AS ak, {name_key("album_name")} AS bk FROM lost),
known AS (SELECT id, popularity, {name_key("name")} AS tk, {name_key("album.name")} AS bk,
                 {name_key("artist.name")} AS ak
          FROM (SELECT *, unnest(artists) AS artist FROM track_cur)),
best AS (SELECT k.n, c.id FROM keyed k JOIN known c ON c.tk = k.tk AND c.ak = k.ak
         QUALIFY row_number() OVER (PARTITION BY k.n ORDER BY coalesce(c.bk = k.bk, false) DESC,
                                    c.popularity DESC, c.id) = 1)
SELECT track_uri, track_name, artist_name, album_name, id AS match_id, plays, ms_played
FROM keyed LEFT JOIN best USING (n)"""


LISTENER_FEATURE_PLAYLISTS_SQL = """
WITH current AS (
  SELECT id AS track_id, arg_max({'d': danceability, 'e': energy, 'v': valence, 't': tempo}, fetched_at) AS f
  FROM feature_catalog WHERE id IN (SELECT id FROM track_catalog) GROUP BY id),
pool AS (
  SELECT track_id, f.d AS d, f.e AS e, f.v AS v, f.t AS t FROM current
  WHERE f.d IS NOT NULL AND f.e IS NOT NULL AND f.v IS NOT NULL AND f.t IS NOT NULL
    AND NOT (isnan(f.d) OR isnan(f.e) OR isnan(f.v) OR isnan(f.t))),
stats AS (
  SELECT avg(d) AS ad, stddev_pop(d) AS sd, avg(e) AS ae, stddev_pop(e) AS se,
         avg(v) AS av, stddev_pop(v) AS sv, avg(t) AS mt, stddev_pop(t) AS st FROM pool),
points AS (
  SELECT track_id, coalesce((d - ad) / nullif(sd, 0), 0) AS d, coalesce((e - ae) / nullif(se, 0), 0) AS e,
         coalesce((v - av) / nullif(sv, 0), 0) AS v, coalesce((t - mt) / nullif(st, 0), 0) AS t FROM pool, stats),
listened AS (
  SELECT username, split_part(track_uri, ':', 3) AS track_id, sum(ms_played) AS ms
  FROM plays WHERE track_uri IS NOT NULL GROUP BY ALL),
profiles AS (
  SELECT username, sum(ms * d) / sum(ms) AS d, sum(ms * e) / sum(ms) AS e, sum(ms * v) / sum(ms) AS v, sum(ms * t) / sum(ms) AS t
  FROM listened JOIN points USING (track_id) GROUP BY username HAVING sum(ms) > 0),
near AS (
  SELECT p.username, x.track_id, sqrt((x.d - p.d) ** 2 + (x.e - p.e) ** 2 + (x.v - p.v) ** 2 + (x.t - p.t) ** 2) AS distance
  FROM profiles p, points x
  WHERE NOT EXISTS (SELECT 1 FROM listened l WHERE l.username = p.username AND l.track_id = x.track_id)),
ranked AS (
  SELECT username, CAST(row_number() OVER (PARTITION BY username ORDER BY distance, track_id) AS INT) AS rank, track_id, distance FROM near)
SELECT * FROM ranked WHERE rank <= 50
"""

SONG_LISTENING_STATS_SQL = r"""
WITH RECURSIVE current AS (
  SELECT id, arg_max({'name': name, 'artist': artists[1].id, 'ms': duration_ms}, fetched_at) AS r FROM track_catalog GROUP BY id),
tracks AS (
  SELECT id, nullif(trim(regexp_replace(lower(r.name), '\s+', ' ', 'g')), '') AS name, r.artist AS artist, r.ms AS ms FROM current),
reach AS (
  SELECT id, id AS other FROM tracks
  UNION
  SELECT reach.id, b.id FROM reach JOIN tracks a ON a.id = reach.other
  JOIN tracks b ON a.name = b.name AND a.artist = b.artist AND abs(a.ms - b.ms) <= 5000),
songs AS (SELECT id AS track_id, min(other) AS song_id FROM reach GROUP BY id),
stats AS (
  SELECT split_part(track_uri, ':', 3) AS track_id, count(*) AS plays, sum(ms_played) AS ms_played,
         min(CAST(timezone('America/New_York', strptime(ts, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC') AS DATE)) AS discovery_date
  FROM plays WHERE track_uri IS NOT NULL GROUP BY 1)
SELECT song_id, count(*) AS track_ids, count(plays) AS played_ids, CAST(sum(plays) AS BIGINT) AS plays,
       CAST(sum(ms_played) AS BIGINT) AS ms_played, min(discovery_date) AS discovery_date
FROM songs LEFT JOIN stats USING (track_id) GROUP BY song_id HAVING count(plays) > 0
"""
