"""Parse RSS 2.0 and Atom documents into structs.

Spark's `from_xml` is unsuitable here: it hides the root element's name, matches element names
case-insensitively and accepts junk after the root. Documents are parsed by expat in Arrow batches.
"""

import re
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit, ltrim, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from feedlake.functions.binding import ColumnOrName
from feedlake.functions.text import WHITE_SPACE
from feedlake.schemas import FEED_ENTRIES_SCHEMA
from feedlake.session import ship_package

ENTRY_FIELDS = ("published", "author", "link", "title", "content")
VALID_FEED_VERDICTS = ("rss", "atom")

ENTRIES_SCHEMA = ArrayType(
    StructType([FEED_ENTRIES_SCHEMA[name] for name in ENTRY_FIELDS])
)

_FEED_SCHEMA = StructType().add("verdict", StringType()).add("entries", ENTRIES_SCHEMA)
_XML_SPACE = " \t\r\n"
_BARE_AMPERSAND = re.compile(r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)")
_VERBATIM_SECTION = re.compile(
    r"(<!\[CDATA\[.*?(?:\]\]>|\Z)|<!--.*?(?:-->|\Z))", re.DOTALL
)


def _escape_bare_ampersands(xml: str) -> str:
    """Escape bare ampersands. This also prevents expansion of entities the document declares."""
    if not _BARE_AMPERSAND.search(xml):
        return xml
    sections = _VERBATIM_SECTION.split(xml)
    sections[::2] = [_BARE_AMPERSAND.sub("&amp;", section) for section in sections[::2]]
    return "".join(sections)


def _parse_xml(xml: str) -> Element:
    """Parse without namespace processing, so element names are matched literally."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(_escape_bare_ampersands(xml), True)
    return builder.close()


def _find_children(parents: list[Element], name: str) -> list[Element]:
    return [child for parent in parents for child in parent if child.tag == name]


def _extract_texts(elements: list[Element]) -> list[str]:
    return ["".join(element.itertext()).strip(_XML_SPACE) for element in elements]


def _first_text(elements: list[Element]) -> str | None:
    return _extract_texts(elements[:1])[0] if elements else None


def _parse_rss_entry(item: list[Element]) -> dict:
    permalinks = [
        guid
        for guid in _find_children(item, "guid")
        if guid.get("isPermaLink") != "false"
    ]
    return {
        "published": _first_text(_find_children(item, "pubDate")),
        "author": _first_text(
            _find_children(item, "author") or _find_children(item, "dc:creator")
        ),
        "link": _first_text(_find_children(item, "link") or permalinks),
        "title": _first_text(_find_children(item, "title")),
        "content": _extract_texts(_find_children(item, "content:encoded")) or None,
    }


def _parse_atom_entry(entry: list[Element]) -> dict:
    links = _find_children(entry, "link")
    href = next(
        (
            link.get("href")
            for link in links
            if link.get("rel", "alternate") == "alternate"
        ),
        None,
    )
    return {
        "published": _first_text(_find_children(entry, "published")),
        "author": _first_text(_find_children(_find_children(entry, "author"), "name")),
        "link": href and href.strip(_XML_SPACE),
        "title": _first_text(_find_children(entry, "title")),
        "content": _extract_texts(_find_children(entry, "content")) or None,
    }


def parse_entry(xml: str) -> dict | None:
    """Parse a standalone RSS `item` or Atom `entry` into its fields, or None if malformed."""
    try:
        root = _parse_xml(xml)
    except expat.ExpatError:
        return None
    return _parse_rss_entry([root]) if root.tag == "item" else _parse_atom_entry([root])


def _parse_document(xml: str | None) -> tuple[str, list[dict]]:
    if not xml:
        return "missing", []
    try:
        root = _parse_xml(xml)
    except expat.ExpatError:
        return "malformed", []
    if root.tag == "rss":
        items = _find_children(_find_children([root], "channel"), "item")
        return "rss", [_parse_rss_entry([item]) for item in items]
    if root.tag == "feed":
        return "atom", [
            _parse_atom_entry([entry]) for entry in _find_children([root], "entry")
        ]
    return "not_feed", []


def _read_documents(documents: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_document(xml.as_py()) for xml in documents], to_arrow_type(_FEED_SCHEMA)
    )


def parse_feed(xml: ColumnOrName) -> Column:
    """Parse a feed into a struct of `verdict` and `entries`. Rejected documents have no entries.

    The verdict is 'rss', 'atom', 'missing', 'malformed' or 'not_feed'. Parsing is strict, except
    that a leading byte order mark, leading whitespace, invalid UTF-8 and bare ampersands are
    tolerated. Missing entry fields are null; empty fields stay empty.
    """
    ship_package(SparkSession.active())
    document = ltrim(make_valid_utf8(xml), lit("\N{BYTE ORDER MARK}" + WHITE_SPACE))
    return arrow_udf(_read_documents, _FEED_SCHEMA)(document)
