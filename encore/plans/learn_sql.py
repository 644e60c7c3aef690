"""Reference SQL (DuckDB dialect) for the parts of the model reports that do not depend on a model."""

from encore.plans.listening_sql import LOCAL_CTE
from encore.plans.tables_sql import CURRENT_CTES

# Every unplayed track ranked for every listener, then compared with what they newly heard from 2024 on.
POPULAR_RECOMMENDATIONS_SQL = f"""WITH {LOCAL_CTE},{CURRENT_CTES},
heard AS (SELECT * FROM loc WHERE track_id IN (SELECT id FROM track_cur)),
earlier AS (SELECT DISTINCT username, track_id FROM heard WHERE stream_year < 2024),
fresh AS (SELECT DISTINCT username, track_id FROM heard WHERE stream_year >= 2024
          EXCEPT SELECT username, track_id FROM earlier),
popularity AS (SELECT c.id AS track_id, coalesce(sum(h.ms_played), 0) AS ms
               FROM track_cur c LEFT JOIN heard h ON h.track_id = c.id AND h.stream_year < 2024 GROUP BY c.id),
popular AS (SELECT u.username, p.track_id
            FROM (SELECT DISTINCT username FROM earlier) u CROSS JOIN popularity p
            ANTI JOIN earlier e ON e.username = u.username AND e.track_id = p.track_id
            QUALIFY row_number() OVER (PARTITION BY u.username ORDER BY p.ms DESC, p.track_id) <= 50)
SELECT f.username, count(*)::BIGINT AS new_tracks, count(p.track_id)::BIGINT AS popular_hits
FROM fresh f LEFT JOIN popular p ON p.username = f.username AND p.track_id = f.track_id
WHERE f.username IN (SELECT username FROM earlier)
GROUP BY f.username"""
