"""Map each query to the independent SQL reference implementation it is tested against."""

from feedlake.queries import (
    annotations,
    annotations_sql,
    feeds,
    feeds_sql,
    landing,
    landing_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
)

SQL_EQUIVALENTS = {
    feeds.entry_defaults: feeds_sql.ENTRY_DEFAULTS,
    feeds.extraction_stamp: feeds_sql.EXTRACTION_DATES,
    feeds.date_parse: feeds_sql.PARSED_DATES,
    feeds.date_localize: feeds_sql.LOCAL_PUBLICATION_TIMES,
    feeds.recent_filter: feeds_sql.RECENT_ENTRIES,
    feeds.url_valid: feeds_sql.LINK_VALIDITY,
    feeds.url_fetch: feeds_sql.FETCHED_PAGES,
    feeds.redirect_resolve: feeds_sql.RESOLVED_REDIRECTS,
    feeds.unparsed_date_shapes: feeds_sql.UNPARSED_DATE_SHAPES,
    feeds.missed_entries: feeds_sql.MISSED_ENTRIES,
    feeds.entry_revisions: feeds_sql.ENTRY_REVISIONS,
    feeds.fetch_plan: feeds_sql.FETCH_QUEUES,
    feeds.fetch_schedule: feeds_sql.REQUEST_SCHEDULE,
    feeds.host_backlog: feeds_sql.HOST_BACKLOGS,
    feeds.fetch_outcomes: feeds_sql.URL_OUTCOMES,
    feeds.host_backoff: feeds_sql.HOST_SLOWDOWNS,
    feeds.refetch_schedule: feeds_sql.REMAINING_REQUESTS,
    landing.landing_create: landing_sql.ALL_ARTICLES,
    landing.landing_compact: landing_sql.COMPACTED_HISTORY,
    landing.not_null_check: landing_sql.PULL_VERDICTS,
    landing.query_source: landing_sql.RENAMED_LATEST_BATCH,
    landing.latest_batch: landing_sql.LATEST_BATCH,
    landing.text_unescape: landing_sql.UNESCAPED_TEXTS,
    landing.title_clean: landing_sql.CLEANED_TITLES,
    landing.content_clean: landing_sql.CLEANED_CONTENTS,
    landing.populated_filter: landing_sql.POPULATED_ARTICLES,
    landing.clean_latest: landing_sql.CLEANED_LATEST_BATCH,
    landing.clean_backfill: landing_sql.CLEANED_HISTORY,
    landing.preview: landing_sql.FIRST_CONTENTS,
    annotations.noun_phrases: annotations_sql.NOUN_PHRASES,
    annotations.article_vectors: annotations_sql.ARTICLE_VECTORS,
    annotations.seeded_keywords: annotations_sql.SEEDED_KEYWORDS,
    annotations.emotion_label: annotations_sql.EMOTION_LABELS,
    annotations.batch_inference: annotations_sql.LABEL_SCORES,
    annotations.daily_top_keywords: annotations_sql.DAILY_TOP_KEYWORDS,
    annotations.trending_phrases: annotations_sql.TRENDING_PHRASES,
    annotations.emotion_mix: annotations_sql.EMOTION_MIX,
    annotations.seed_mentions: annotations_sql.SEED_MENTIONS,
    annotations.seed_relevance: annotations_sql.SEED_RELEVANCE,
    annotations.keyword_pairs: annotations_sql.KEYWORD_PAIRS,
    annotations.boilerplate_prefixes: annotations_sql.REPEATED_OPENINGS,
    annotations.emotion_agreement: annotations_sql.EMOTION_AGREEMENT,
    summaries.summary_route: summaries_sql.SUMMARY_ROUTES,
    summaries.summary_stuff: summaries_sql.WHOLE_ARTICLE_SUMMARIES,
    summaries.structured_completion: summaries_sql.COMPLETIONS,
    summaries.chunk_concat: summaries_sql.PARTIAL_DOCUMENTS,
    summaries.summary_progress: summaries_sql.SUMMARY_PROGRESS,
    streams.stream_clean_latest: streams_sql.KEPT_LATEST_BATCH,
    streams.stream_new_links: streams_sql.LINK_REGISTER,
    streams.stream_rolling_counts: streams_sql.ROLLING_VOLUMES,
}
