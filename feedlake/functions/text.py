"""Word and sentence tokenization, whitespace normalization, and title and body cleaning."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    contains,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    split,
    struct,
    to_json,
    unhex,
)

from feedlake.functions.binding import ColumnOrName

# Unicode whitespace, including no-break spaces and the four information separators.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE_CLASS = r"\x1c-\x1f\p{IsWhite_Space}"
SPACE = f"[{SPACE_CLASS}]"

# A word is a maximal run of Unicode letters or numbers.
WORD_CLASS = r"\p{L}\p{N}"
WORD = f"[{WORD_CLASS}]+"
NON_WORD_PATTERN = f"[^{WORD_CLASS}]+"

# Match whole runs of words at once. Explicitly listed characters are the fastest to test.
_WORD_RUN_PATTERN = f"(?:[{string.ascii_lowercase} ]+|[{WORD_CLASS}])++"

BLANK_LINE = "\n\n"


def literal_pattern(text: str) -> str:
    """Return a regular expression that matches `text` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def contains_any(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Return whether the text contains any of the substrings (case-sensitive); false for null."""
    has_match = lit(False)
    for substring in substrings:
        has_match = has_match | contains(text, lit(substring))
    return coalesce(has_match, lit(False))


def fingerprint(*values: ColumnOrName) -> Column:
    """Return a null-safe SHA-256 of the values, to compare long texts without shuffling them."""
    return unhex(sha2(to_json(struct(*values)), 256))


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    # The pattern skips single ASCII spaces, by far the most common case, to avoid replacing them.
    return F.trim(regexp_replace(text, f"{SPACE}(?:{SPACE}+|(?<! ))", " "))


def unescape(text: ColumnOrName, newline_replacement: str = "") -> Column:
    """Replace line feeds (removed by default), then unescape backslash-escaped apostrophes."""
    single_line = replace(text, lit("\n"), lit(newline_replacement))
    return replace(single_line, lit("\\'"), lit("'"))


def clean_title(title: ColumnOrName) -> Column:
    """Unescape the title and strip the trailing ' - ' left by a truncated site name."""
    return trim(rtrim(unescape(title), lit(" -")))


def _boilerplate_pattern(prefixes: Sequence[str]) -> str:
    return r"\A(?:" + "|".join(map(literal_pattern, prefixes)) + ")"


def clean_content(content: ColumnOrName, prefixes: Sequence[str]) -> Column:
    """Unescape the body and strip the first matching boilerplate prefix."""
    return trim(regexp_replace(unescape(content), _boilerplate_pattern(prefixes), ""))


def has_content(content: ColumnOrName, prefixes: Sequence[str]) -> Column:
    """Return whether `clean_content` would be non-empty, without computing it; false for null."""
    pattern = f"{_boilerplate_pattern(prefixes)}?+{SPACE}*+[^{SPACE_CLASS}]"
    return coalesce(regexp_like(unescape(content), lit(pattern)), lit(False))


def words(text: ColumnOrName) -> Column:
    """Return the words of the text in order, preserving case."""
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words; 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def first_words(text: ColumnOrName, count: int) -> Column:
    """Return the first `count` words without scanning the rest of the text."""
    # A leading separator yields an empty element, and the last element is the unsplit remainder.
    tokens = F.slice(split(text, NON_WORD_PATTERN, count + 2), 1, count + 1)
    return F.slice(array_remove(tokens, ""), 1, count)


def truncate_to_words(text: ColumnOrName, count: int) -> Column:
    """Truncate the text after its `count`th word, or after its last word if it has fewer."""
    return regexp_extract(text, rf"\A(?:[^{WORD_CLASS}]*+{WORD}){{0,{count}}}+", 0)


def has_min_words(text: ColumnOrName, count: int) -> Column:
    """Return whether the text has at least `count` words, scanning only as far as needed."""
    pattern = rf"\A(?:[^{WORD_CLASS}]*+{WORD}+){{{count}}}+"
    return regexp_like(coalesce(text, lit("")), lit(pattern))


def normalize_terms(text: ColumnOrName) -> Column:
    """Return the lowercased words separated only by spaces, as a compact tokenized form."""
    return lower(array_join(regexp_extract_all(text, lit(_WORD_RUN_PATTERN), 0), " "))


def normalize_words(text: ColumnOrName) -> Column:
    """Join the words, preserving case: one space for whitespace-only gaps, several otherwise."""
    return array_join(
        regexp_extract_all(collapse_spaces(text), lit(_WORD_RUN_PATTERN), 0), "  "
    )


def split_terms(normalized_text: ColumnOrName) -> Column:
    """Split the output of `normalize_terms` or `normalize_words` into words."""
    return array_remove(split(normalized_text, " "), "")


def split_sentences(text: ColumnOrName) -> Column:
    """Split the text at line feeds and at whitespace after '.', '!' or '?', without trimming."""
    return regexp_extract_all(text, lit(rf"(?:[^.!?\n]+|[.!?](?!{SPACE}))++[.!?]?"), 0)
