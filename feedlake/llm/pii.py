"""Anchor-based detection and redaction of personally identifiable information (PII).

A single Aho-Corasick pass finds anchors that may indicate PII: at-signs, digits, URL schemes and
keywords such as 'iban', 'street' or 'password'. From each anchor, a small parser scans outwards to
the candidate's boundaries and validates it. No parser scans the same range twice, so run time is
linear in the text length for any input, and text without anchors costs only the initial pass.
"""

import ipaddress
import itertools
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from feedlake.functions.binding import ColumnOrName
from feedlake.llm.batches import map_texts

# Basic kinds are identified by format alone. The others need a keyword or additional checks.
BASIC_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (
    *BASIC_PII_KINDS,
    "mailbox",
    "telephone",
    "street",
    "account",
    "ipv6",
    "login",
    "secret",
)

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | set(string.ascii_letters)
_DOMAIN_CHARS = _ALPHANUMERIC | {"-"}
_LOCAL_PART_CHARS = _DOMAIN_CHARS | set("._%+")
# Combining accents, plus letters from cased scripts, since those separate words with spaces.
_NON_ASCII_LETTERS = frozenset(map(chr, range(0x300, 0x370))) | {
    letter
    for letter in map(chr, range(0xC0, 0x2000))
    if letter.lower() != letter.upper()
}
_UNICODE_DOMAIN_CHARS = _DOMAIN_CHARS | _NON_ASCII_LETTERS
_UNICODE_LOCAL_PART_CHARS = _LOCAL_PART_CHARS | _NON_ASCII_LETTERS
_NAME_CHARS = _UNICODE_DOMAIN_CHARS | set(".'")
_SPACE_CHARS = frozenset(" ")
_PHONE_SEPARATORS = frozenset(" ().-")
_PHONE_CHARS = _DIGITS | _PHONE_SEPARATORS
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_USER_INFO_CHARS = _LOCAL_PART_CHARS | set("~!$&'()*,;=:")
_SECRET_CHARS = _LOCAL_PART_CHARS | set("~!$&*=/#@^")
_QUOTES = frozenset("\"'")
_PADDING_CHARS = _QUOTES | _SPACE_CHARS
_KEYWORD_SEPARATORS = _PADDING_CHARS | set(":=#.")

_DOT_VARIANTS = (".", "[dot]", " [dot] ", "(dot)", " (dot) ")
_STREET_NAME_WORDS = 3
_STREET_KEYWORDS = ("at", "to", "address", "address:")

# Numbers treated as years unless the context indicates otherwise.
_YEARS = frozenset(map(str, range(1800, 2100)))

# The delimiter of a PEM block's header and footer, and the characters of its label and body.
_PEM_DELIMITER = "-----"
_PEM_LABEL_CHARS = frozenset(string.ascii_uppercase + string.digits + " ")
_BASE64_CHARS = _ALPHANUMERIC | set("+/=\r\n")

# Formats of North American phone numbers and Social Security numbers.
_NUMBER_FORMATS = {
    "(000) 000-0000": "telephone",
    "000-000-0000": "telephone",
    "000.000.0000": "telephone",
    "000-00-0000": "account",
}
_DIGITS_TO_ZERO = str.maketrans(string.digits, "0" * 10)

_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class Span(NamedTuple):
    """A PII match with offsets in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


class _Anchor(NamedTuple):
    """An anchor's offsets. `floor` is where its parser last stopped, which bounds backward scans."""

    start: int
    end: int
    floor: int


_ParseResult = tuple[int, list[Span]]
"""The offset a parser has scanned up to, and the spans it found."""


def find_pii(text: ColumnOrName) -> Column:
    """Return all PII spans in a text as an array of `kind`, `start` and `end`; empty for null.

    Spans are sorted by `PII_KINDS` order, then by start offset. Spans of the same basic kind never
    overlap, but spans of different kinds may. A nested span is included only if its kind is in
    `BASIC_PII_KINDS`. There is no limit on text length. Only this column is read, row by row, so
    duplicate rows get identical results and empty input gives empty output.
    """

    def find_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find_spans_batch(texts), _SPANS_TYPE)

    return map_texts(
        text, lambda: find_batch, "array<struct<kind: string, start: int, end: int>>"
    )


def redact(text: ColumnOrName) -> Column:
    """Replace each PII span, or group of overlapping spans, with a placeholder such as '[EMAIL]'.

    All other text is unchanged, and nulls are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), _find_spans_batch(texts)), pa.string()
        )

    return map_texts(text, lambda: redact_batch, "string")


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    segments, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            segments += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]


def _find_spans_batch(texts: pa.Array) -> list[list[Span]]:
    non_null_texts = texts.fill_null("")
    return list(
        map(
            _find_spans,
            non_null_texts.to_pylist(),
            pc.ascii_lower(non_null_texts).to_pylist(),
        )
    )


def _find_spans(text: str, lowered: str) -> list[Span]:
    all_spans: set[Span] = set()
    cursors: dict[Callable, int] = defaultdict(int)
    for last_index, (length, parsers) in _build_automaton().iter(lowered):
        start = last_index + 1 - length
        for parser in parsers:
            if start >= cursors[parser]:
                cursors[parser], spans = parser(
                    text, _Anchor(start, last_index + 1, cursors[parser])
                )
                all_spans.update(spans)
    return sorted(
        _drop_nested_spans(all_spans),
        key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end),
    )


def _drop_nested_spans(spans: set[Span]) -> Iterator[Span]:
    """Drop spans contained in another span, unless their kind is in `BASIC_PII_KINDS`."""
    max_end = 0
    for span in sorted(
        spans, key=lambda span: (span.start, -span.end, PII_KINDS.index(span.kind))
    ):
        if span.kind in BASIC_PII_KINDS or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    anchor_parsers = {
        ("@",): [_parse_email, _parse_unicode_email],
        ("[at]", "(at)"): [_parse_obfuscated_email],
        tuple(string.digits): [
            _parse_ipv4,
            _parse_card,
            _parse_formatted_number,
            _parse_bare_iban,
        ],
        ("+",): [_parse_international_phone],
        (":",): [_parse_ipv6],
        ("://",): [_parse_url_credentials],
        ("tel:", "phone", "telephone", "cellphone", "mobile", "fax", "telefax"): [
            _parse_labelled_phone
        ],
        (" avenue", " boulevard", " drive", " lane", " road", " street"): [
            _parse_street
        ],
        ("iban",): [_parse_labelled_iban],
        ("account", "acct", "passport", "ssn"): [_parse_account],
        ("access_key", "api_key", "apikey", "passwd", "password", "secret", "token"): [
            _parse_secret
        ],
        ("bearer ",): [_parse_bearer_token],
        ("akia", "ghp_", "github_pat_", "glpat-", "sk_live_", "xoxb-"): [
            _parse_access_key
        ],
        (f"{_PEM_DELIMITER}begin ",): [_parse_private_key],
    }
    automaton = ahocorasick.Automaton()
    for keywords, parsers in anchor_parsers.items():
        for keyword in keywords:
            automaton.add_word(keyword, (len(keyword), parsers))
    automaton.make_automaton()
    return automaton


def _scan_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while text[pos : pos + 1] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, min_pos: int, allowed: frozenset[str]) -> int:
    while pos > min_pos and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed: frozenset[str], separators: str
) -> Iterator[range]:
    """Yield consecutive runs of `allowed` characters from `pos`, delimited by single separators."""
    while (end := _scan_forward(text, pos, allowed)) > pos:
        yield range(pos, end)
        if end == len(text) or text[end] not in separators:
            return
        pos = end + 1


def _extract_digits(text: str) -> str:
    return "".join(filter(_DIGITS.__contains__, text))


def _match_prefix(text: str, pos: int, prefixes: tuple[str, ...]) -> str:
    """Return the first of the lowercase `prefixes` that matches at `pos`, ignoring case, or ''."""
    return next(
        (
            prefix
            for prefix in prefixes
            if text[pos : pos + len(prefix)].lower() == prefix
        ),
        "",
    )


def _is_word_start(text: str, pos: int) -> bool:
    return pos == 0 or text[pos - 1] not in _ALPHANUMERIC


def _make_parse_result(kind: str, start: int, end: int, valid: bool) -> _ParseResult:
    return end, [Span(kind, start, end)] if valid else []


def _parse_email(
    text: str,
    anchor: _Anchor,
    mailbox: frozenset[str] = _LOCAL_PART_CHARS,
    domain: frozenset[str] = _DOMAIN_CHARS,
) -> _ParseResult:
    start = _scan_backward(text, anchor.start, anchor.floor, mailbox)
    labels = list(_scan_groups(text, anchor.end, domain, "."))
    if start == anchor.start or len(labels) < 2:
        return anchor.end, []
    return _make_parse_result("email", start, labels[-1].stop, True)


def _parse_unicode_email(text: str, anchor: _Anchor) -> _ParseResult:
    """Parse a non-ASCII email address, which `_parse_email` alone would truncate or miss."""
    end, spans = _parse_email(
        text, anchor, _UNICODE_LOCAL_PART_CHARS, _UNICODE_DOMAIN_CHARS
    )
    return end, [Span("mailbox", a, b) for _, a, b in spans if not text[a:b].isascii()]


def _parse_obfuscated_email(text: str, anchor: _Anchor) -> _ParseResult:
    """Parse an obfuscated email address such as 'jo [at] mail [dot] example'."""
    local_part_end = _scan_backward(text, anchor.start, anchor.floor, _SPACE_CHARS)
    start = _scan_backward(
        text, local_part_end, anchor.floor, _UNICODE_LOCAL_PART_CHARS
    )
    pos = _scan_forward(text, anchor.end, _SPACE_CHARS)
    label_ends = []
    while (end := _scan_forward(text, pos, _UNICODE_DOMAIN_CHARS)) > pos:
        label_ends.append(end)
        pos = end + len(_match_prefix(text, end, _DOT_VARIANTS))
    if start == local_part_end or len(label_ends) < 2:
        return anchor.end, []
    return _make_parse_result("mailbox", start, label_ends[-1], True)


def _parse_ipv4(text: str, anchor: _Anchor) -> _ParseResult:
    groups = list(itertools.islice(_scan_groups(text, anchor.start, _DIGITS, "."), 4))
    octets = (text[group.start : group.stop].lstrip("0") for group in groups)
    valid = len(groups) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )
    return _make_parse_result("ip", anchor.start, groups[-1].stop, valid)


def _is_card(number: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(number))]
    checksum = sum(digits[::2]) + sum(_LUHN_DOUBLED[digit] for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _parse_card(text: str, anchor: _Anchor) -> _ParseResult:
    """Parse a card number. Those embedded in a longer run of numbers are reported as 'account'."""
    groups = list(_scan_groups(text, anchor.start, _DIGITS, " -"))
    end = groups[-1].stop
    if end - anchor.start < 13:
        return end, []
    if _is_card(text[anchor.start : end]):
        return _make_parse_result("card", anchor.start, end, True)
    ungrouped_candidates = [
        (group.start, group.stop) for group in groups if len(group) >= 13
    ]
    grouped_candidates = [
        (group.start, groups[i + 3].stop)
        for i, group in enumerate(groups[:-3])
        if all(len(other) == 4 for other in groups[i : i + 4])
    ]
    return end, [
        Span("account", a, b)
        for a, b in ungrouped_candidates + grouped_candidates
        if _is_card(text[a:b])
    ]


def _find_number_end(text: str, start: int) -> int:
    return _scan_backward(
        text, _scan_forward(text, start, _PHONE_CHARS), start, _PHONE_SEPARATORS
    )


def _parse_international_phone(text: str, anchor: _Anchor) -> _ParseResult:
    """Parse an international phone number, reported as 'telephone' if it runs into other numbers."""
    if text[anchor.end : anchor.end + 1] not in _DIGITS:
        return anchor.end, []
    end = _find_number_end(text, anchor.end)
    if (n_digits := len(_extract_digits(text[anchor.end : end]))) <= 15:
        return _make_parse_result("phone", anchor.start, end, n_digits >= 9)
    prefixes = itertools.accumulate(text[anchor.start : end].split(" "), "{} {}".format)
    candidates = itertools.takewhile(lambda number: len(number) <= 32, prefixes)
    numbers = [
        number.rstrip(" ().-")
        for number in candidates
        if 9 <= len(_extract_digits(number)) <= 15
    ]
    return end, [
        Span("telephone", anchor.start, anchor.start + len(n)) for n in numbers[-1:]
    ]


def _parse_formatted_number(text: str, anchor: _Anchor) -> _ParseResult:
    """Parse an unlabelled number that matches one of the `_NUMBER_FORMATS`."""
    start = scan_start = anchor.start
    if text[max(start - 1, 0) : start + 6].translate(_DIGITS_TO_ZERO) == "(000) 0":
        start, scan_start = start - 1, start + 5
    *_, last_group = _scan_groups(text, scan_start, _DIGITS, "-.")
    kind = _NUMBER_FORMATS.get(text[start : last_group.stop].translate(_DIGITS_TO_ZERO))
    return _make_parse_result(
        kind,
        start,
        last_group.stop,
        kind is not None and _is_word_start(text, anchor.start),
    )


def _parse_street(text: str, anchor: _Anchor) -> _ParseResult:
    """Parse a house number followed by a capitalized name with a suffix such as 'Street'."""
    start = anchor.start + 1
    if text[anchor.end : anchor.end + 1].isalnum():
        return anchor.end, []
    for n_words in range(_STREET_NAME_WORDS + 1):
        if not (text[start].isupper() or text[start].isdigit()) or not text.endswith(
            " ", 0, start
        ):
            break
        start, end = (
            _scan_backward(text, start - 1, anchor.floor, _NAME_CHARS),
            start - 1,
        )
        if n_words and text[start:end].rstrip(string.ascii_uppercase).isdigit():
            return _make_parse_result(
                "street", start, anchor.end, _is_address(text, start, anchor.end)
            )
    return anchor.end, []


def _is_address(text: str, start: int, end: int) -> bool:
    """Return whether a street match follows a keyword, or else ends its phrase and has a non-year number.

    This avoids false positives such as 'in 2008 Wall Street collapsed' and 'some 500 Wall Street
    traders'.
    """
    preceding_words = text[max(start - 12, 0) : start].lower().split()
    if preceding_words and preceding_words[-1] in _STREET_KEYWORDS:
        return True
    phrase_continues = text[end : end + 1] == " " and text[end + 1 : end + 2].islower()
    return not phrase_continues and text[start:end].partition(" ")[0] not in _YEARS


def _find_value_start(text: str, anchor: _Anchor) -> int:
    """Return the offset of the value that follows a keyword, as in 'Account no.: 123'."""
    pos = _scan_forward(text, anchor.end, _KEYWORD_SEPARATORS)
    label_suffix = _match_prefix(text, pos, ("number", "no", "nr"))
    return _scan_forward(text, pos + len(label_suffix), _KEYWORD_SEPARATORS)


def _is_date_like(number: str) -> bool:
    """Return whether a number looks like years or a date: '2019-2020', '1950 1960' or '5.11.2024'."""
    runs = itertools.groupby(number, _DIGITS.__contains__)
    groups = ["".join(run) for is_digit, run in runs if is_digit]
    non_year_lengths = [len(group) for group in groups if group not in _YEARS]
    return len(non_year_lengths) <= 2 and max(non_year_lengths, default=0) <= 2


def _parse_labelled_phone(text: str, anchor: _Anchor) -> _ParseResult:
    if not _is_word_start(text, anchor.start):
        return anchor.start, []
    start = _find_value_start(text, anchor)
    number = text[start : _find_number_end(text, start)]
    valid = 7 <= len(_extract_digits(number)) <= 15 and not _is_date_like(number)
    return _make_parse_result("telephone", start, start + len(number), valid)


def _parse_account(text: str, anchor: _Anchor) -> _ParseResult:
    if not _is_word_start(text, anchor.start):
        return anchor.start, []
    start = _find_value_start(text, anchor)
    number = text[start : _scan_forward(text, start, _DOMAIN_CHARS)]
    valid = (
        start > anchor.end
        and len(_extract_digits(number)) > 6
        and not _is_date_like(number)
    )
    return _make_parse_result("account", start, start + len(number), valid)


def _parse_labelled_iban(text: str, anchor: _Anchor) -> _ParseResult:
    return _parse_iban_at(text, _scan_forward(text, anchor.end, _KEYWORD_SEPARATORS))


def _parse_bare_iban(text: str, anchor: _Anchor) -> _ParseResult:
    """Parse an unlabelled IBAN, anchored on its check digits. It must be uppercase."""
    start = anchor.start - 2
    if start >= anchor.floor and text[start].isupper() and _is_word_start(text, start):
        end, spans = _parse_iban_at(text, start)
        if text[start:end].isupper():
            return end, spans
    return _scan_forward(text, anchor.end, _ALPHANUMERIC), []


def _parse_iban_at(text: str, start: int) -> _ParseResult:
    iban = ""
    for group in _scan_groups(text[start : start + 44], 0, _ALPHANUMERIC, " "):
        iban += text[start + group.start : start + group.stop]
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1:
                return _make_parse_result("account", start, start + group.stop, True)
    return start, []


def _parse_ipv6(text: str, anchor: _Anchor) -> _ParseResult:
    start = _scan_backward(text, anchor.start, anchor.floor, _IPV6_CHARS)
    end = _scan_forward(text, anchor.end, _IPV6_CHARS)
    adjacent_chars = {text[max(start - 1, 0) : start], text[end : end + 1]}
    if adjacent_chars & _ALPHANUMERIC or len(_extract_digits(text[start:end])) < 3:
        return end, []
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return end, []
    return _make_parse_result("ipv6", start, end, True)


def _parse_url_credentials(text: str, anchor: _Anchor) -> _ParseResult:
    """Parse the 'user:password' credentials that precede a URL's host."""
    end = _scan_forward(text, anchor.end, _USER_INFO_CHARS)
    if not text.startswith("@", end):
        return anchor.end, []
    return _make_parse_result("login", anchor.end, end, ":" in text[anchor.end : end])


def _parse_secret(text: str, anchor: _Anchor) -> _ParseResult:
    """Parse the value assigned to a key such as 'password', if it is quoted or contains a digit."""
    operator_pos = _scan_forward(text, anchor.end, _PADDING_CHARS)
    if not text.startswith(("=", ":"), operator_pos):
        return operator_pos, []
    start = _scan_forward(text, operator_pos + 1, _PADDING_CHARS)
    end = _scan_forward(text, start, _SECRET_CHARS)
    looks_like_secret = text[start - 1] in _QUOTES or bool(
        _extract_digits(text[start:end])
    )
    return _make_parse_result(
        "secret", start, end, looks_like_secret and end - start >= 6
    )


def _parse_bearer_token(text: str, anchor: _Anchor) -> _ParseResult:
    end = _scan_forward(text, anchor.end, _SECRET_CHARS)
    valid = end - anchor.end >= 16 and bool(_extract_digits(text[anchor.end : end]))
    return _make_parse_result("secret", anchor.end, end, valid)


def _parse_access_key(text: str, anchor: _Anchor) -> _ParseResult:
    """Parse an access key that starts with a well-known provider prefix."""
    end = _scan_forward(text, anchor.end, _DOMAIN_CHARS | {"_"})
    valid = _is_word_start(text, anchor.start) and end - anchor.end >= 16
    return _make_parse_result("secret", anchor.start, end, valid)


def _parse_private_key(text: str, anchor: _Anchor) -> _ParseResult:
    """Parse a PEM private key from BEGIN to END, or to the end of its body if it is truncated."""
    label = text[anchor.end : _scan_forward(text, anchor.end, _PEM_LABEL_CHARS)]
    body_start = anchor.end + len(label) + len(_PEM_DELIMITER)
    if "PRIVATE KEY" not in label or not text.endswith(_PEM_DELIMITER, 0, body_start):
        return anchor.end, []
    footer = f"{_PEM_DELIMITER}END {label}{_PEM_DELIMITER}"
    footer_start = text.find(_PEM_DELIMITER, body_start)
    if footer_start >= 0 and text.startswith(footer, footer_start):
        return _make_parse_result(
            "secret", anchor.start, footer_start + len(footer), True
        )
    key = (
        text[body_start : _scan_forward(text, body_start, _BASE64_CHARS)]
        .partition("\n\n")[0]
        .rstrip()
    )
    return _make_parse_result(
        "secret", anchor.start, body_start + len(key), len(key) >= 16
    )
