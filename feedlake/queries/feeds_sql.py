"""DuckDB SQL equivalents of the feed entry and HTTP response queries."""

from feedlake.queries.shared_sql import WHITESPACE_PATTERN, host, local_date, local_time

_UTC_OFFSET_PATTERN = r"(?:Z|([+-])(\d\d):?(\d\d))"
_ISO_DATE_PATTERN = (
    rf"^(\d{{4}})-(\d\d?)-(\d\d?)[Tt](\d\d?):(\d\d?):(\d\d?){_UTC_OFFSET_PATTERN}$"
)
_RFC_DATE_PATTERN = (
    r"^(?i:mon|tue|wed|thu|fri|sat|sun), (\d\d?) ([A-Za-z]{3}) (\d{4})"
    rf" (\d\d?):(\d\d?)(?::(\d\d?))? {_UTC_OFFSET_PATTERN}$"
)

# Parse each entry's publication timestamp and flag whether it is within 24 hours before the fetch.
DATED_ENTRIES = f"""
    WITH matched AS (
        SELECT *,
            regexp_extract(published, '{_ISO_DATE_PATTERN}',
                ['y', 'mo', 'd', 'h', 'mi', 's', 'sign', 'oh', 'om']) AS iso,
            regexp_extract(regexp_replace(published, '{WHITESPACE_PATTERN}+', ' ', 'g'), '{_RFC_DATE_PATTERN}',
                ['d', 'mo', 'y', 'h', 'mi', 's', 'sign', 'oh', 'om']) AS rfc
        FROM feed_entries
    ), fields AS (
        SELECT * EXCLUDE (iso, rfc),
            coalesce(
                try_strptime(iso.y || '-' || iso.mo || '-' || iso.d, '%Y-%m-%d'),
                try_strptime(rfc.y || '-' || rfc.mo || '-' || rfc.d, '%Y-%b-%d')
            ) AS midnight,
            CAST('0' || iso.h || rfc.h AS INT) AS h,
            CAST('0' || iso.mi || rfc.mi AS INT) AS mi,
            CAST('0' || iso.s || rfc.s AS INT) AS s,
            CASE iso.sign || rfc.sign WHEN '-' THEN -1 ELSE 1 END AS sign,
            CAST('0' || iso.oh || rfc.oh AS INT) AS oh,
            CAST('0' || iso.om || rfc.om AS INT) AS om
        FROM matched
    )
    SELECT * EXCLUDE (midnight, h, mi, s, sign, oh, om),
        CASE WHEN year(midnight) > 0 AND h < 24 AND mi < 60 AND s < 60 AND oh < 24 AND om < 60 THEN
            to_timestamp(epoch(midnight) + h * 3600 + mi * 60 + s - sign * (oh * 3600 + om * 60))
        END AS published_ts,
        coalesce(epoch_us(fetched_at) - epoch_us(published_ts) BETWEEN 0 AND 86400000000, false)
            AS recent
    FROM fields
"""

PARSED_DATES = f"""
    SELECT entry_id, published_ts,
        strftime({local_time("published_ts")}, '%Y-%m-%d %H:%M:%S') AS formatted_eastern_published
    FROM ({DATED_ENTRIES})
"""

LOCAL_PUBLICATION_TIMES = f"""
    SELECT table_id, {local_time("published_date")} AS eastern_published,
        strftime(eastern_published, '%Y-%m-%d %H:%M:%S') AS formatted_eastern_published
    FROM landing
"""

RECENT_ENTRIES = (
    f"SELECT entry_id, fetched_at, published_ts FROM ({DATED_ENTRIES}) WHERE recent"
)

ENTRY_DEFAULTS = """
    SELECT entry_id, coalesce(published, 'Unknown date') AS published,
        coalesce(author, 'Unknown author') AS author, coalesce(link, 'Unknown link') AS link
    FROM feed_entries
"""

EXTRACTION_DATES = f"""
    SELECT entry_id, fetched_at, {local_date("fetched_at")} AS extracted_date FROM feed_entries
"""

LINK_VALIDITY = f"""
    SELECT entry_id, link, {host("link")} IS NOT NULL AS valid, {host("link")} AS host
    FROM feed_entries
"""

FETCHED_PAGES = f"""
    WITH chosen AS (
        SELECT *, coalesce(status = 200 AND html IS NOT NULL, false) AS good
        FROM web_pages
        WHERE {host("url")} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY url ORDER BY good DESC, fetched_at DESC, response_id DESC) = 1
    )
    SELECT url, status, CASE WHEN good THEN html END AS body,
        CASE WHEN {host("url")} IS NULL THEN 'invalid_url'
             WHEN status IS NULL THEN 'no_response'
             WHEN NOT good THEN 'bad_response' END AS error
    FROM (SELECT DISTINCT link AS url FROM feed_entries WHERE link IS NOT NULL)
    LEFT JOIN chosen USING (url)
"""

RESOLVED_REDIRECTS = """
    WITH RECURSIVE latest AS (
        SELECT url, status = 200 AND html IS NOT NULL AS good,
            CASE WHEN status IN (301, 302, 303, 307, 308) THEN redirect_to END AS target
        FROM web_pages
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
    ), walk AS (
        SELECT url, url AS reached, 0 AS hops FROM latest
        UNION ALL
        SELECT walk.url, target, hops + 1
        FROM walk JOIN latest ON latest.url = reached
        WHERE target IS NOT NULL AND hops < 30
    )
    SELECT walk.url,
        CASE WHEN target IS NULL THEN reached END AS final_url,
        CASE WHEN target IS NULL THEN hops END AS n_hops,
        CASE WHEN target IS NOT NULL THEN 'too_many' WHEN latest.url IS NULL THEN 'missing'
             WHEN good THEN 'ok' ELSE 'failed' END AS outcome
    FROM walk LEFT JOIN latest ON latest.url = reached
    QUALIFY hops = max(hops) OVER (PARTITION BY walk.url)
"""

UNPARSED_DATE_SHAPES = f"""
    SELECT regexp_replace(regexp_replace(published, '[A-Za-z]+', 'a', 'g'), '[0-9]', '9', 'g')
            AS shape,
        count(DISTINCT entry_id) AS n_entries, count(DISTINCT feed_url) AS n_feeds,
        min(published) AS example
    FROM ({DATED_ENTRIES})
    WHERE published IS NOT NULL AND published_ts IS NULL
    GROUP BY ALL
"""

MISSED_ENTRIES = f"""
    SELECT link, feed_url, fetched_at AS first_seen, count(*) OVER links AS n_sightings,
        CASE WHEN published_ts IS NULL THEN 'no_date'
             WHEN published_ts > fetched_at THEN 'future' ELSE 'stale' END AS reason
    FROM (SELECT DISTINCT * FROM ({DATED_ENTRIES}))
    WHERE link IS NOT NULL AND link NOT IN (SELECT url FROM landing)
    WINDOW links AS (PARTITION BY link)
    QUALIFY NOT bool_or(recent) OVER links
        AND row_number() OVER (PARTITION BY link ORDER BY fetched_at, entry_id) = 1
"""

ENTRY_REVISIONS = """
    WITH sightings AS (
        SELECT * FROM feed_entries
        WHERE link IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY feed_url, link, fetched_at ORDER BY entry_id DESC) = 1
    ), compared AS (
        SELECT *, row_number() OVER history = 1
            OR title IS DISTINCT FROM lag(title) OVER history
            OR content IS DISTINCT FROM lag(content) OVER history AS changed
        FROM sightings
        WINDOW history AS (PARTITION BY feed_url, link ORDER BY fetched_at)
    ), numbered AS (
        SELECT *, CAST(count_if(changed) OVER (
            PARTITION BY feed_url, link ORDER BY fetched_at) AS INT) AS version_no
        FROM compared
    )
    SELECT feed_url, link, version_no, title, min(fetched_at) AS valid_from,
        lead(min(fetched_at)) OVER (PARTITION BY feed_url, link ORDER BY version_no) AS valid_to,
        count(*) AS n_sightings
    FROM numbered
    GROUP BY feed_url, link, version_no, title
"""

FETCH_QUEUES = f"""
    WITH needed AS (
        SELECT link AS url, {host("link")} AS host, min(fetched_at) AS first_needed,
            count(DISTINCT entry_id) AS n_entries,
            link IN (SELECT url FROM web_pages WHERE status = 200 AND html IS NOT NULL) AS stored
        FROM ({DATED_ENTRIES})
        WHERE recent AND {host("link")} IS NOT NULL AND (
            title IS NULL OR coalesce(len(content), 0) = 0
            OR contains(link, 'tv77') AND NOT contains(link, 'townforum'))
        GROUP BY link
    )
    SELECT *, CASE WHEN NOT stored THEN
        row_number() OVER (PARTITION BY host, stored ORDER BY first_needed, url) END AS queue_no
    FROM needed
"""

REQUEST_SCHEDULE = f"""
    WITH RECURSIVE urls AS (
        SELECT link AS url, {host("link")} AS host, min(fetched_at) AS first_seen
        FROM feed_entries WHERE {host("link")} IS NOT NULL GROUP BY link
    ), slots AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY host ORDER BY first_seen, url) AS slot_no
        FROM urls
    ), timed AS (
        SELECT *, first_seen AS request_at FROM slots WHERE slot_no = 1
        UNION ALL
        SELECT s.*, greatest(s.first_seen, t.request_at + INTERVAL 60 SECONDS)
        FROM timed t JOIN slots s ON s.host = t.host AND s.slot_no = t.slot_no + 1
    )
    SELECT * FROM timed
"""

HOST_BACKLOGS = f"""
    SELECT host, count(*) AS n_urls, count(*) FILTER (request_at > first_seen) AS n_delayed,
        max(epoch_us(request_at) - epoch_us(first_seen)) / 1e6 AS longest_wait_seconds,
        max(request_at) AS last_request_at
    FROM ({REQUEST_SCHEDULE})
    GROUP BY host
"""

URL_OUTCOMES = f"""
    WITH latest AS (
        SELECT url, count(*) OVER own AS n_attempts, fetched_at AS last_attempt_at,
            status AS last_status, bool_or(status = 200) OVER own AS answered
        FROM web_pages WHERE {host("url")} IS NOT NULL
        WINDOW own AS (PARTITION BY url)
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
    )
    SELECT * EXCLUDE (answered),
        CASE WHEN answered THEN 'answered'
            WHEN last_status NOT IN (408, 429) AND last_status // 100 != 5 THEN 'declined'
            WHEN n_attempts >= 5 THEN 'abandoned'
            ELSE 'retry' END AS state,
        CASE WHEN state = 'retry'
            THEN last_attempt_at + to_minutes([10, 20, 40, 80][n_attempts]) END AS retry_at
    FROM latest
"""

HOST_SLOWDOWNS = f"""
    SELECT host, count(*) AS n_responses, count(*) FILTER (change = 2) AS n_overloads,
        CAST(list_reduce(
            list_prepend(1, list(change ORDER BY fetched_at, response_id)),
            lambda factor, step: least(16, greatest(1, factor * step))
        ) AS INT) AS slowdown
    FROM (
        SELECT *, {host("url")} AS host,
            CAST(if(status NOT IN (429, 503), 0.5, 2) AS DOUBLE) AS change
        FROM web_pages
    )
    WHERE host IS NOT NULL
    GROUP BY host
"""

REMAINING_REQUESTS = f"""
    WITH RECURSIVE urls AS (
        SELECT link AS url, {host("link")} AS host, min(fetched_at) AS seen
        FROM feed_entries WHERE {host("link")} IS NOT NULL GROUP BY link
    ), wanted AS (
        SELECT url, host, coalesce(retry_at, seen) AS first_seen, coalesce(slowdown, 1) AS slowdown
        FROM urls LEFT JOIN ({URL_OUTCOMES}) USING (url) LEFT JOIN ({HOST_SLOWDOWNS}) USING (host)
        WHERE state IS NULL OR state = 'retry'
    ), slots AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY host ORDER BY first_seen, url) AS slot_no
        FROM wanted
    ), timed AS (
        SELECT *, first_seen AS request_at FROM slots WHERE slot_no = 1
        UNION ALL
        SELECT s.*, greatest(s.first_seen, t.request_at + to_seconds(60 * s.slowdown))
        FROM timed t JOIN slots s ON s.host = t.host AND s.slot_no = t.slot_no + 1
    )
    SELECT url, host, first_seen, slot_no, request_at, slowdown FROM timed
"""
