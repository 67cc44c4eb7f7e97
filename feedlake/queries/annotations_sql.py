"""DuckDB SQL reference implementations of the annotation queries and their reports."""

from feedlake.queries.shared_sql import (
    CURRENT_ARTICLES,
    WHITESPACE_PATTERN,
    cleaned_content,
    cleaned_title,
    host,
    words,
)

_WORDS = f"""
    SELECT table_id, lower(unnest(found)) AS term, generate_subscripts(found, 1) AS place
    FROM (SELECT table_id, {words("content")} AS found FROM landing)
"""

NOUN_PHRASES = rf"""
    WITH pieces AS (
        SELECT table_id, unnest(found) AS piece, generate_subscripts(found, 1) AS place
        FROM (
            SELECT table_id,
                regexp_extract_all(content, '[^\p{{L}}\p{{N}}]*[\p{{L}}\p{{N}}]+') AS found
            FROM landing)
    ), tagged AS (
        SELECT table_id, place, lower(word) AS word, adjacent, coalesce(tag,
            CASE WHEN regexp_matches(word, '^\p{{Lu}}') THEN 'PROPN' ELSE 'NOUN' END) AS class
        FROM (
            SELECT *, {words("piece")}[1] AS word,
                regexp_full_match(piece, '{WHITESPACE_PATTERN}+[\p{{L}}\p{{N}}]+') AS adjacent
            FROM pieces)
        LEFT JOIN tag_lexicon ON term = lower(word)
    ), compared AS (
        SELECT *, coalesce(adjacent
            AND lag(class) OVER (PARTITION BY table_id ORDER BY place) || ' ' || class
                IN ('PROPN PROPN', 'ADJ ADJ', 'ADJ NOUN', 'NOUN NOUN'), false) AS continues
        FROM tagged
    ), runs AS (
        SELECT table_id, run_no, string_agg(word, ' ' ORDER BY place) AS phrase
        FROM (
            SELECT *, count_if(NOT continues) OVER (PARTITION BY table_id ORDER BY place) AS run_no
            FROM compared)
        GROUP BY table_id, run_no
        HAVING bool_or(class = 'PROPN') OR bool_or(class = 'NOUN') AND count(*) > 1
    )
    SELECT table_id,
        coalesce(list(phrase ORDER BY run_no) FILTER (phrase IS NOT NULL), []) AS phrases
    FROM landing LEFT JOIN runs USING (table_id)
    GROUP BY table_id
"""

_USABLE_VECTORS = """
    SELECT * FROM term_vectors
    WHERE len(vector) = 32 AND len(list_filter(vector, lambda x: isfinite(x))) = 32
"""

_TERMS = f"""
    SELECT table_id, term, vector, n
    FROM (SELECT table_id, term, count(*) AS n FROM ({_WORDS}) GROUP BY ALL)
    JOIN ({_USABLE_VECTORS}) USING (term)
    WHERE length(term) >= 2 AND term NOT IN (SELECT term FROM stop_words)
"""

ARTICLE_VECTORS = f"""
    WITH means AS (
        SELECT table_id, i, sum(n) AS n_terms, sum(vector[i] * n) / sum(n) AS mean
        FROM ({_TERMS}), range(1, 33) AS dimensions(i)
        GROUP BY ALL
    )
    SELECT table_id, CAST(coalesce(max(n_terms), 0) AS BIGINT) AS n_terms,
        list(mean ORDER BY i) FILTER (i IS NOT NULL) AS vector
    FROM landing LEFT JOIN means USING (table_id)
    GROUP BY table_id
"""

_SEED_VECTOR = f"""
    WITH seeds AS (
        SELECT seed, i, avg(vector[i]) AS mean
        FROM (
            SELECT seed, lower(unnest({words("seed")})) AS term
            FROM (SELECT DISTINCT term AS seed FROM focus_terms))
        JOIN ({_USABLE_VECTORS}) USING (term), range(1, 33) AS dimensions(i)
        GROUP BY ALL
    )
    SELECT list(coalesce(mean, 0) ORDER BY i) AS seed
    FROM range(1, 33) AS dimensions(i)
    LEFT JOIN (SELECT i, avg(mean) AS mean FROM seeds GROUP BY i) USING (i)
"""

SEEDED_KEYWORDS = f"""
    WITH targets AS MATERIALIZED (
        SELECT table_id, list_transform(vector, lambda x, i: x * 0.75 + seed[i] * 0.25) AS target
        FROM ({ARTICLE_VECTORS}), ({_SEED_VECTOR})
    ), cosines AS (
        SELECT table_id, term AS keyword, list_cosine_similarity(vector, target) AS cosine
        FROM ({_TERMS}) JOIN targets USING (table_id)
        WHERE list_dot_product(vector, vector) > 0 AND list_dot_product(target, target) > 0
    )
    SELECT table_id,
        CAST(row_number() OVER (PARTITION BY table_id ORDER BY cosine DESC, keyword) AS INT)
            AS rank_no,
        keyword, round(cosine, 4) AS score
    FROM cosines
    QUALIFY rank_no <= 5
"""

_LABEL_SUMS = f"""
    SELECT table_id, label, sum(weight) AS total
    FROM ({_WORDS}) JOIN emotion_weights USING (term)
    WHERE place <= 512 AND isfinite(weight)
    GROUP BY ALL
"""

EMOTION_LABELS = f"""
    SELECT table_id, coalesce(label, 'neutral') AS label,
        1 / (1 + exp(-coalesce(total, 0))) AS score
    FROM landing LEFT JOIN ({_LABEL_SUMS}) AS sums USING (table_id)
    QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY total DESC, sums.label) = 1
"""

LABEL_SCORES = f"""
    WITH scored AS (
        SELECT table_id, list(1 / (1 + exp(-coalesce(total, 0))) ORDER BY label) AS scores
        FROM (SELECT table_id FROM landing WHERE content IS NOT NULL)
        CROSS JOIN (SELECT DISTINCT label FROM emotion_weights)
        LEFT JOIN ({_LABEL_SUMS}) USING (table_id, label)
        GROUP BY table_id
    )
    SELECT table_id, CAST(least(n, 512) AS INT) AS n_tokens, n > 512 AS truncated, scores
    FROM (SELECT table_id, coalesce(len({words("content")}), 0) AS n FROM landing)
    LEFT JOIN scored USING (table_id)
"""

DAILY_TOP_KEYWORDS = f"""
    WITH counts AS (
        SELECT local_date, keyword, count(*) AS n_articles, count(DISTINCT host) AS n_hosts
        FROM ({CURRENT_ARTICLES}) JOIN ({SEEDED_KEYWORDS}) USING (table_id)
        GROUP BY local_date, keyword
    )
    SELECT local_date,
        CAST(row_number() OVER (PARTITION BY local_date ORDER BY n_articles DESC, keyword) AS INT)
            AS rank_no,
        keyword, n_articles, n_hosts
    FROM counts
    QUALIFY rank_no <= 10
"""

TRENDING_PHRASES = f"""
    WITH articles AS ({CURRENT_ARTICLES}), counts AS (
        SELECT local_date, phrase, count(*) AS n
        FROM (
            SELECT local_date, unnest(list_distinct(phrases)) AS phrase
            FROM articles JOIN ({NOUN_PHRASES}) USING (table_id))
        GROUP BY ALL
    ), compared AS (
        SELECT local_date, phrase, n AS n_articles,
            (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM counts AS other
             WHERE other.phrase = today.phrase
                AND today.local_date - other.local_date BETWEEN 1 AND 7) AS n_before,
            (SELECT count(*) FROM articles WHERE articles.local_date = today.local_date) AS d,
            (SELECT count(*) FROM articles
             WHERE today.local_date - articles.local_date BETWEEN 1 AND 7) AS b
        FROM counts AS today
        WHERE n >= 3
    )
    SELECT local_date, phrase, n_articles, n_before,
        (n_articles + 1) * (b + 1) / ((n_before + 1) * (d + 1)) AS lift
    FROM compared
    WHERE (n_articles + 1) * (b + 1) >= 3 * (n_before + 1) * (d + 1)
"""

EMOTION_MIX = f"""
    SELECT coalesce(articles.host, '') AS host, local_date, label, count(*) AS n_articles,
        count(*) / sum(count(*)) OVER (PARTITION BY articles.host, local_date) AS article_share,
        avg(score) AS mean_score
    FROM ({CURRENT_ARTICLES}) AS articles JOIN ({EMOTION_LABELS}) USING (table_id)
    WHERE {cleaned_content("content")} != ''
    GROUP BY articles.host, local_date, label
"""

SEED_MENTIONS = f"""
    WITH wanted AS (
        SELECT seed, lower(unnest(found)) AS term, generate_subscripts(found, 1) AS step,
            len(found) AS size
        FROM (SELECT DISTINCT term AS seed, {words("term")} AS found FROM focus_terms)
    ), mentions AS (
        SELECT table_id, seed AS term
        FROM ({_WORDS}) JOIN wanted USING (term)
        GROUP BY table_id, seed, size, place - step
        HAVING count(*) = size
    ), by_label AS (
        SELECT term, local_date, label, count(*) AS mentions, count(DISTINCT table_id) AS articles
        FROM mentions
        JOIN ({CURRENT_ARTICLES}) USING (table_id)
        JOIN ({EMOTION_LABELS}) USING (table_id)
        GROUP BY ALL
    )
    SELECT term, local_date, CAST(sum(mentions) AS BIGINT) AS n_mentions,
        CAST(sum(articles) AS BIGINT) AS n_articles,
        first(label ORDER BY articles DESC, label) AS top_emotion
    FROM by_label
    GROUP BY term, local_date
"""

SEED_RELEVANCE = f"""
    WITH scored AS (
        SELECT table_id, round(list_cosine_similarity(vector, seed), 4) AS score
        FROM ({ARTICLE_VECTORS}), ({_SEED_VECTOR})
        WHERE list_dot_product(vector, vector) > 0 AND list_dot_product(seed, seed) > 0
    )
    SELECT local_date,
        CAST(row_number() OVER (PARTITION BY local_date ORDER BY score DESC, table_id) AS INT)
            AS rank_no,
        table_id, url, {cleaned_title("title")} AS cleaned_title, score
    FROM ({CURRENT_ARTICLES}) JOIN scored USING (table_id)
    QUALIFY rank_no <= 20
"""

KEYWORD_PAIRS = f"""
    WITH keywords AS (
        SELECT table_id, keyword, count(*) OVER (PARTITION BY keyword) AS n
        FROM ({CURRENT_ARTICLES}) JOIN ({SEEDED_KEYWORDS}) USING (table_id)
    )
    SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_articles,
        a.n AS n_a, b.n AS n_b,
        count(*) * (SELECT count(DISTINCT table_id) FROM keywords) / (a.n * b.n) AS lift
    FROM keywords AS a JOIN keywords AS b ON a.table_id = b.table_id AND a.keyword < b.keyword
    GROUP BY a.keyword, b.keyword, a.n, b.n
    HAVING count(*) >= 3
"""

REPEATED_OPENINGS = f"""
    WITH openings AS (
        SELECT url, {host("url")} AS host, {cleaned_content("content")} AS body,
            regexp_extract(body, '^[^.!?]*[.!?]') AS opening
        FROM landing
        WHERE host IS NOT NULL AND body != ''
    )
    SELECT host, opening, count(DISTINCT url) AS n_urls, host_urls
    FROM openings
    JOIN (SELECT host, count(DISTINCT url) AS host_urls FROM openings GROUP BY host) USING (host)
    WHERE opening != ''
    GROUP BY host, opening, host_urls
    HAVING n_urls >= 3 AND 5 * n_urls >= host_urls
"""

HUMAN_LABELS = """
    SELECT table_id, label AS human_label
    FROM emotion_votes
    WHERE label IS NOT NULL
    GROUP BY table_id, label
    QUALIFY row_number() OVER (
        PARTITION BY table_id ORDER BY count(DISTINCT rater_id) DESC, label) = 1
"""

EMOTION_AGREEMENT = f"""
    WITH pairs AS (
        SELECT label AS predicted, human_label
        FROM ({EMOTION_LABELS}) JOIN ({HUMAN_LABELS}) USING (table_id)
    )
    SELECT label, count(*) FILTER (human_label = label) AS n_human,
        count(*) FILTER (predicted = label) AS n_predicted,
        count(*) FILTER (predicted = human_label) AS n_agree,
        n_agree / nullif(n_predicted, 0) AS precision_rate,
        n_agree / nullif(n_human, 0) AS recall_rate
    FROM (SELECT *, unnest(list_distinct([predicted, human_label])) AS label FROM pairs)
    GROUP BY label
"""
