"""Newsroom-specific settings and chat model limits."""

from dataclasses import dataclass

LOCAL_TIMEZONE = "US/Eastern"

# Placeholder values for missing feed entry fields.
UNKNOWN_DATE = "Unknown date"
UNKNOWN_AUTHOR = "Unknown author"
UNKNOWN_LINK = "Unknown link"
UNKNOWN_TITLE = "Unknown title"

# Site descriptions that precede the article text on scraped pages.
BOILERPLATE_PREFIXES = (
    "Ostrel Vale, QV",
    "Neighbours (and guests) of Dunmarrow.",
    "New in Veldmoor? Say hello!",
)

KEYWORDS_PER_ARTICLE = 5
VECTOR_SIZE = 32
CLASSIFIER_MAX_TOKENS = 512


@dataclass(frozen=True)
class IngestRules:
    """Rules for transforming feed entries into landing rows.

    Attributes:
        zone: the time zone used to derive a batch's date.
        lookback_hours: the maximum age of an entry at the time of the pull.
        extra_date_patterns: Spark datetime patterns to try after the built-in date formats.
        forum_markers: substrings that identify a link as a forum post.
        teaser_markers: substrings that identify a link whose feed entry contains only a teaser.
        whole_posts: keep every paragraph of a forum post instead of only the last one.
        lenient: recover entries from malformed documents during ingest instead of in a later replay.
    """

    zone: str = LOCAL_TIMEZONE
    lookback_hours: int = 24
    extra_date_patterns: tuple[str, ...] = ()
    forum_markers: tuple[str, ...] = ("townforum",)
    teaser_markers: tuple[str, ...] = ("tv77",)
    whole_posts: bool = False
    lenient: bool = False


@dataclass(frozen=True)
class SummaryLimits:
    """Token limits that control how an article is chunked for summarization.

    Attributes:
        context: the context window size; an article below this size is summarized in one call.
        reserve: the part of the context window reserved for the prompt and the reply.
        chunk: the chunk size for longer articles.
        overlap: the overlap between consecutive chunks when a paragraph is split.
        collapse: the maximum combined size of the partial summaries in one merge call.
        min_words: the minimum article length to summarize, in words rather than tokens.
    """

    context: int = 16_385
    reserve: int = 0
    chunk: int = 1_000
    overlap: int = 15
    collapse: int = 3_000
    min_words: int = 250

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.chunk:
            raise ValueError("overlap must be at least 0 and smaller than chunk")
        if self.collapse < 1:
            raise ValueError("collapse must be positive")
        if self.context - self.reserve < self.min_words:
            raise ValueError("an article of min_words must fit the context")


DEFAULT_INGEST_RULES = IngestRules()
DEFAULT_SUMMARY_LIMITS = SummaryLimits()
