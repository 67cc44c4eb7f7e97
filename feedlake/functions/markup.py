"""Extract paragraphs and titles from HTML, tolerating the malformed markup of news sites."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from feedlake.functions.binding import ColumnOrName, reusable
from feedlake.functions.entities import decode_entities
from feedlake.functions.text import collapse_spaces, contains_any

_NAME_END = r"(?=[\s/>])"
# A quoted attribute value may contain '>'.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TAG_BODY = f"(?:/?[a-z]|[!?]){_ATTRIBUTES}"
_COMMENT = r"!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE = rf"(script|style){_NAME_END}.*?(?:</\1{_NAME_END}[^>]*+>|\z)"

# Tags that close an open paragraph.
_PARAGRAPH_BOUNDARY = "p|/(?:p|div|article|section|main|td|li|blockquote|body)"


def _strip_tags_except(html: ColumnOrName, allowed_tags: str) -> Column:
    """Strip comments, scripts, styles and all tags that do not match the `allowed_tags` pattern.

    As in a browser, unclosed markup extends to the end of the page. This also keeps matching
    linear in time, since the search for a closing delimiter is never repeated.
    """
    tag_pattern = rf"(?!(?:{allowed_tags}){_NAME_END}){_TAG_BODY}>|{_TAG_BODY}\z"
    # Escape a literal '<' so it cannot start a new tag once the tag after it is stripped.
    # Few pages have one, and substring checks find them far more cheaply than the regex.
    page = col(html) if isinstance(html, str) else html
    has_literal_lt = page.contains("<<") | page.contains("</<")
    escaped = when(has_literal_lt, regexp_replace(page, "<(?=/?<)", "&lt;")).otherwise(
        page
    )
    return regexp_replace(
        escaped, f"(?is)<(?:{_COMMENT}|{_SCRIPT_OR_STYLE}|{tag_pattern})", ""
    )


def _extract_raw_paragraphs(html: ColumnOrName) -> Column:
    body_pattern = rf"(?:[^<]++|<(?!(?:{_PARAGRAPH_BOUNDARY}){_NAME_END}))*+"
    paragraph_pattern = f"(?i)<p{_NAME_END}{_ATTRIBUTES}>({body_pattern})"
    return regexp_extract_all(
        _strip_tags_except(html, _PARAGRAPH_BOUNDARY), lit(paragraph_pattern), 1
    )


def _extract_raw_elements(html: ColumnOrName, tag: str) -> Column:
    element_pattern = rf"(?is)<{tag}{_NAME_END}{_ATTRIBUTES}>(.*?)</{tag}\s*>"
    up_to_last_end_tag = regexp_extract(
        _strip_tags_except(html, f"/?{tag}"), rf"(?is)\A.*</{tag}\s*>", 0
    )
    return regexp_extract_all(up_to_last_end_tag, lit(element_pattern), 1)


@reusable
def paragraphs(html: ColumnOrName) -> Column:
    """Return the text of each paragraph in order, preserving whitespace."""
    return transform(_extract_raw_paragraphs(html), decode_entities)


@reusable
def last_paragraph(html: ColumnOrName) -> Column:
    """Return the text of the last paragraph, or an empty string if there is none."""
    last = transform(F.slice(_extract_raw_paragraphs(html), -1, 1), decode_entities)
    return concat_ws("", last)


def join_paragraphs(texts: ColumnOrName) -> Column:
    """Join paragraph texts into a single line. An empty paragraph still adds a separator space."""
    return array_join(transform(texts, collapse_spaces), " ")


@reusable
def page_text(html: ColumnOrName) -> Column:
    """Return the article body: the page's paragraphs joined into a single line."""
    return join_paragraphs(paragraphs(html))


@reusable
def page_title(
    html: ColumnOrName, url: ColumnOrName, forum_markers: Sequence[str]
) -> Column:
    """Return the text of the first title element, or null if there is none.

    On forum pages the title element holds the forum name, so all h1 headings are joined instead.
    """
    return extract_title(html, contains_any(url, forum_markers))


def extract_title(html: ColumnOrName, is_forum: Column) -> Column:
    """Extract the title like `page_title`, using a precomputed `is_forum` flag."""
    headings = array(array_join(_extract_raw_elements(html, "h1"), ""))
    titles = F.slice(_extract_raw_elements(html, "title"), 1, 1)
    selected = when(is_forum, headings).otherwise(titles)
    return get(transform(selected, decode_entities), 0)
