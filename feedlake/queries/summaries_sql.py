"""DuckDB SQL equivalents of the summary and model reply queries."""

from feedlake.queries.shared_sql import (
    WHITESPACE_PATTERN,
    cleaned_content,
    trimmed,
    words,
)

SUMMARY_ROUTES = f"""
    SELECT table_id, coalesce(len({words("content")}), 0) AS n_tokens,
        CASE WHEN n_tokens < 16385 THEN 'stuff' ELSE 'map_reduce' END AS route
    FROM landing
"""

WHOLE_ARTICLE_SUMMARIES = rf"""
    WITH cut AS (
        SELECT table_id, string_split(
            regexp_replace(content, '([.!?]){WHITESPACE_PATTERN}', '\1' || chr(10), 'g'), chr(10)) AS found
        FROM landing
        WHERE len({words("content")}) >= 250
    ), sentences AS (
        SELECT table_id, place, {trimmed("piece")} AS sentence
        FROM (SELECT table_id, unnest(found) AS piece, generate_subscripts(found, 1) AS place
              FROM cut)
    ), counted AS (
        SELECT table_id, place, CASE WHEN term NOT IN (SELECT term FROM stop_words)
            THEN count(*) OVER (PARTITION BY table_id, term) END AS frequency
        FROM (SELECT table_id, place, lower(unnest({words("sentence")})) AS term FROM sentences)
    ), ranked AS (
        SELECT table_id, place, count(*) AS n_words, sum(count(*)) OVER (
            PARTITION BY table_id
            ORDER BY coalesce(sum(frequency) / count(frequency), 0) DESC, place) AS running
        FROM counted
        GROUP BY table_id, place
    ), chosen AS (
        SELECT table_id, string_agg(
            CASE WHEN n_words <= 300 THEN sentence ELSE array_to_string(
                regexp_extract_all(sentence, '[^\p{{L}}\p{{N}}]*[\p{{L}}\p{{N}}]+')[:300], '') END,
            ' ' ORDER BY place) AS summary
        FROM ranked JOIN sentences USING (table_id, place)
        WHERE running <= 300 OR running = n_words
        GROUP BY table_id
    )
    SELECT table_id, CASE WHEN summary IS NULL THEN 'too_short' ELSE 'ok' END AS status, summary
    FROM landing LEFT JOIN chosen USING (table_id)
"""

COMPLETIONS = """
    WITH calls AS (
        SELECT *, (CASE WHEN json_valid(body) THEN body END)
            -> '$.choices[0].message.function_call' AS call
        FROM (SELECT DISTINCT * FROM model_replies)
    ), decoded AS (
        SELECT *, CASE WHEN status = 200 AND (call ->> '$.name') = 'summarize'
            AND json_type(call, '$.arguments') = 'VARCHAR' AND json_valid(call ->> '$.arguments')
            THEN call ->> '$.arguments' END AS arguments
        FROM calls
    )
    SELECT table_id, stage, chunk_no, reply_id,
        CASE WHEN json_type(arguments, '$.summary') = 'VARCHAR' THEN arguments ->> '$.summary' END
            AS summary,
        CASE WHEN status IS NULL THEN 'no_reply' WHEN status != 200 THEN 'http_error'
             WHEN summary IS NULL THEN 'bad_reply' END AS error,
        count(*) OVER request AS n_attempts
    FROM decoded
    WINDOW request AS (PARTITION BY table_id, stage, chunk_no)
    QUALIFY CASE WHEN count(summary) OVER request > 0
        THEN row_number() OVER (request ORDER BY summary IS NULL, received_at, reply_id)
        ELSE row_number() OVER (request ORDER BY received_at DESC, reply_id DESC) END = 1
"""

PARTIAL_DOCUMENTS = f"""
    SELECT table_id, CAST(count(summary) AS INT) AS n_parts,
        list(CAST(chunk_no AS BIGINT) ORDER BY chunk_no) FILTER (summary IS NOT NULL)
            = range(max(chunk_no) + 1) AS complete,
        string_agg(summary, chr(10) || chr(10) ORDER BY chunk_no) AS text
    FROM ({COMPLETIONS})
    WHERE stage = 'map'
    GROUP BY table_id
    HAVING n_parts > 0
"""

SUMMARY_PROGRESS = f"""
    WITH requests AS (
        SELECT table_id, count(*) AS sent, count(error) AS failed,
            bool_or(stage = 'article' AND summary IS NOT NULL) AS done
        FROM ({COMPLETIONS})
        GROUP BY table_id
    )
    SELECT table_id, coalesce(sent, 0) AS n_requests, coalesce(failed, 0) AS n_failed,
        CASE WHEN done THEN 'done' WHEN complete THEN 'mapped'
             WHEN len({words("content")}) < 250 THEN 'too_short'
             WHEN sent IS NULL THEN 'unsent' ELSE 'retry' END AS progress
    FROM landing
    LEFT JOIN requests USING (table_id)
    LEFT JOIN ({PARTIAL_DOCUMENTS}) USING (table_id)
    WHERE {cleaned_content("content")} != ''
"""
