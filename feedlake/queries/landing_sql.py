"""DuckDB SQL equivalents of the landing table queries."""

from feedlake.queries.feeds_sql import DATED_ENTRIES
from feedlake.queries.shared_sql import cleaned_content, cleaned_title, unescaped

ALL_ARTICLES = "SELECT * FROM landing"

LATEST_BATCH = """
    SELECT * FROM landing WHERE extraction_date = (SELECT max(extraction_date) FROM landing)
"""

RENAMED_LATEST_BATCH = f"""
    SELECT * FROM ({LATEST_BATCH})
        AS renamed(article_id, batch_date, published_at, link, byline, headline, body)
"""

UNESCAPED_TEXTS = f"""
    SELECT table_id, {unescaped("title")} AS title, {unescaped("content")} AS content FROM landing
"""

CLEANED_TITLES = (
    f"SELECT table_id, {cleaned_title('title')} AS cleaned_title FROM landing"
)

CLEANED_CONTENTS = (
    f"SELECT table_id, {cleaned_content('content')} AS cleaned_content FROM landing"
)

POPULATED_ARTICLES = f"""
    SELECT table_id, extraction_date, url FROM landing WHERE {cleaned_content("content")} != ''
"""

CLEANED_LATEST_BATCH = f"""
    SELECT *, {cleaned_title("title")} AS cleaned_title,
        {cleaned_content("content")} AS cleaned_content
    FROM ({LATEST_BATCH})
    WHERE cleaned_content != ''
"""

CLEANED_HISTORY = f"""
    SELECT table_id, extraction_date, {cleaned_title("title")} AS cleaned_title,
        {cleaned_content("content")} AS cleaned_content,
        coalesce(cleaned_content != '', false) AS populated
    FROM landing
"""

FIRST_CONTENTS = f"""
    SELECT table_id, CAST(row_number() OVER (ORDER BY table_id) AS INT) AS row_no, content
    FROM ({CLEANED_LATEST_BATCH})
    QUALIFY row_no <= 5
"""

COMPACTED_HISTORY = """
    SELECT *, min(extraction_date) OVER article AS first_extracted,
        count(*) OVER article AS n_landings,
        count(DISTINCT [title, content]) OVER article AS n_versions
    FROM landing
    WINDOW article AS (PARTITION BY url, CASE WHEN url = 'Unknown link' THEN table_id END)
    QUALIFY row_number() OVER (article ORDER BY extraction_date DESC, table_id DESC) = 1
"""

PULL_VERDICTS = f"""
    WITH checked AS (
        SELECT feed_url, fetched_at, list_distinct([
            CASE WHEN published_ts IS NULL THEN 'published_date' END,
            CASE WHEN link IS NULL THEN 'url' END,
            CASE WHEN author IS NULL THEN 'author' END,
            CASE WHEN title IS NULL THEN 'title' END]) AS lacking
        FROM ({DATED_ENTRIES})
    )
    SELECT feed_url, fetched_at, count(*) AS n_rows,
        count(*) FILTER (len(lacking) > 0) AS n_bad_rows,
        list_sort(list_distinct(flatten(list(lacking)))) AS null_columns,
        n_bad_rows = 0 AS accepted, CASE WHEN accepted THEN n_rows ELSE 0 END AS n_stored
    FROM checked
    GROUP BY feed_url, fetched_at
"""
