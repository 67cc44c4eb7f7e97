"""DuckDB batch queries that compute the final state of the streaming jobs' output tables."""

from feedlake.queries.feeds_sql import DATED_ENTRIES
from feedlake.queries.landing_sql import CLEANED_LATEST_BATCH

KEPT_LATEST_BATCH = f"""
    SELECT table_id, extraction_date, url, cleaned_title, cleaned_content
    FROM ({CLEANED_LATEST_BATCH})
"""

LINK_REGISTER = f"""
    SELECT link, entry_id, feed_url, title, published_ts AS published_date,
        fetched_at AS first_seen, max(fetched_at) OVER (PARTITION BY link) AS last_seen
    FROM ({DATED_ENTRIES})
    WHERE recent AND link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY fetched_at, entry_id) = 1
"""

ROLLING_VOLUMES = f"""
    SELECT feed_url,
        to_timestamp((floor(epoch(published_ts) / 21600) - back) * 21600) AS window_start,
        count(*) AS n_publications
    FROM (
        SELECT DISTINCT feed_url, link, published_ts
        FROM ({DATED_ENTRIES})
        WHERE recent AND link IS NOT NULL
    ), range(4) AS slides(back)
    GROUP BY ALL
"""
