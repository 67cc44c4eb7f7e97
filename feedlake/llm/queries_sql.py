"""DuckDB SQL reference implementations of selected corpus queries, used to verify them in tests."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed
    WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter
    FROM orders, range(1, 6) numbers(step)
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           list_distinct([
               if(len(words) < 50, 'A', NULL),
               if(100 * len(list_distinct(words)) < 65 * len(words), 'B', NULL),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', NULL),
               if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
           ]) AS failed
    FROM texts
), fates AS (
    SELECT *, coalesce(list_min([instr(filter_order, name) FOR name IN failed]), 6) AS leaves_at
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (leaves_at > step) AS kept,
           count(*) FILTER (leaves_at = step) AS removed,
           count(*) FILTER (leaves_at < step AND list_contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = [letter]) AS unique_fails,
           count(*) FILTER (leaves_at = step AND good) AS good_lost,
           count(*) FILTER (leaves_at = step AND toxic) AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley,
       letter AS "filter"
FROM counted
"""

VECTOR_CLUSTERS = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids(round, cluster, centroid) AS (
    SELECT 0, row_number() OVER (ORDER BY sha256('3:' || vec_id))::INTEGER - 1 AS cluster, vector
    FROM vectors
    QUALIFY cluster < 8
    UNION ALL (
        WITH members AS (
            SELECT cluster, vector
            FROM vectors, centroids
            QUALIFY 1 = row_number() OVER (PARTITION BY vec_id ORDER BY list_sum(
                [(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(vector, centroid)]), cluster)
        ), totals AS (
            SELECT cluster, place, sum(vector[place]) AS total, count(*) AS n
            FROM members, range(1, 65) places(place)
            GROUP BY ALL
        ), means AS (
            SELECT cluster, list((total // n - (total % n < 0)::INTEGER)::BIGINT ORDER BY place)
                AS mean
            FROM totals
            GROUP BY cluster
        )
        SELECT round + 1, cluster, coalesce(mean, centroid)
        FROM centroids LEFT JOIN means USING (cluster)
        WHERE round < 10
    )
), assigned AS (
    SELECT vec_id, cluster, centroid,
           list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(vector, centroid)]) AS far
    FROM vectors, centroids
    WHERE round = 10
    QUALIFY 1 = row_number() OVER (PARTITION BY vec_id ORDER BY far, cluster)
)
SELECT vec_id, cluster, far::BIGINT AS distance,
       sum(far) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(far) OVER ()::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
"""
