"""Decode HTML character entities per the HTML standard, using native Spark expressions."""

import json
from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from feedlake.functions.binding import bind_value

_ENTITY = r"&(#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|[A-Za-z][A-Za-z0-9]*;?)"

# Legacy names such as 'amp' and 'copy' are valid without a semicolon; match the longest first.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_LEGACY_ENTITY_PATTERN = r"\A(?:" + "|".join(_LEGACY_ENTITY_NAMES) + ")"

# Numeric entities 128 to 159 are interpreted as Windows-1252.
_CP1252_RANGE = range(0x80, 0xA0)
_CP1252_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in _CP1252_RANGE
)


@cache
def _build_entity_lookup_json() -> str:
    """Build the JSON entity lookup, bucketed by first letter since Spark map lookups are linear."""
    lookup: dict[str, dict[str, str]] = {"": {"": "&"}}
    for name, characters in html5.items():
        lookup.setdefault(name[0], {})[name] = characters
    return json.dumps(lookup)


def _decode_named_entity(name: Column) -> Column:
    def decode(lookup: Column) -> Column:
        def get_entity(key: Column) -> Column:
            return try_element_at(try_element_at(lookup, substring(key, 1, 1)), key)

        # An unknown name yields an empty legacy name, which maps back to '&'.
        legacy_name = regexp_extract(name, _LEGACY_ENTITY_PATTERN, 0)
        return coalesce(
            get_entity(name),
            concat(
                get_entity(legacy_name),
                regexp_replace(name, _LEGACY_ENTITY_PATTERN, ""),
            ),
        )

    return bind_value(
        from_json(lit(_build_entity_lookup_json()), "map<string,map<string,string>>"),
        decode,
    )


def _decode_numeric_entity(entity: Column) -> Column:
    def to_character(code_point: Column) -> Column:
        is_invalid = ~code_point.between(1, 0x10FFFF) | code_point.between(
            0xD800, 0xDFFF
        )
        cp1252_position = (code_point - (_CP1252_RANGE.start - 1)).cast("int")
        return (
            when(is_invalid, "\N{REPLACEMENT CHARACTER}")
            .when(
                code_point.between(_CP1252_RANGE[0], _CP1252_RANGE[-1]),
                substring(lit(_CP1252_CHARACTERS), cp1252_position, 1),
            )
            .otherwise(
                F.decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
            )
        )

    # Eight significant digits exceed the maximum code point in either base and cannot overflow.
    digits = regexp_extract(entity, r"0*(\p{XDigit}{1,8})", 1)
    decimal = when(entity.rlike("[xX]"), conv(digits, 16, 10)).otherwise(digits)
    return bind_value(decimal.cast("long"), to_character)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities in a single pass: '&amp;lt;' becomes '&lt;'."""

    def append_decoded(plain_text: Column, entity: Column) -> Column:
        decoded = when(entity.startswith("#"), _decode_numeric_entity(entity))
        return concat_ws(
            "", plain_text, decoded.otherwise(_decode_named_entity(entity))
        )

    entities = regexp_extract_all(text, lit(_ENTITY), 1)
    segments = zip_with(split(text, _ENTITY), entities, append_decoded)
    return when(text.contains("&"), array_join(segments, "")).otherwise(text)
