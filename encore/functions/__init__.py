"""Column expressions shared by the operators. All run JVM-side inside codegen."""

from encore.functions.clock import (
    DEFAULT_TZ,
    TS_PATTERN,
    is_valid_ts,
    local_parts,
    play_instant,
    strict_ts,
    utc_wall_time,
)
from encore.functions.ids import track_id_from_uri, uri_token_count
from encore.functions.numeric import nan_to_null
from encore.functions.platform import PLATFORM_RULES, simplify_platform
from encore.functions.release import last_image_url, release_parts
from encore.functions.clock import local_date, local_datetime
