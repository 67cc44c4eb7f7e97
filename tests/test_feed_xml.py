"""Tests for RSS and Atom parsing. The documents are synthetic and many are deliberately invalid."""

import os
from urllib.parse import quote

from feedlake.functions.feed_xml import ENTRY_FIELDS, parse_feed
from feedlake.operators.feeds import explode_entries, parse_documents
from feedlake.sources.inputs import read_feed_files
from tests.comparing import rows_of
from tests.rows import NOON, assert_expression_results, entry, evaluate_expression, rss

NULL_ENTRY = dict.fromkeys(ENTRY_FIELDS)


def test_classifies_feed_documents(spark):
    cases = {
        None: "missing",
        "\ufeff \n": "missing",
        "\ufeff\n <?xml version='1.0' encoding='latin-1'?><rss>é</rss>": "rss",
        "<feed><x:y>Q&A &nbsp; &#x26;</x:y></feed>": "atom",
        "<rss><channel>": "malformed",
        "<rss/><rss/>": "malformed",
        "<rss>&#0;</rss>": "malformed",
        "<html><hr></html>": "malformed",
        "<html/>": "not_feed",
        "<RSS/>": "not_feed",
        "<atom:feed xmlns:atom='urn:made-up'/>": "not_feed",
    }
    assert_expression_results(spark, parse_feed("value")["verdict"], cases)


def test_parses_rss_fields(spark):
    document = """
        <rss><item><title>not in a channel</title></item><channel>
          <item>
            <media:group><title>nested</title></media:group><Title>other case</Title>
            <title> Q&A &amp;lt; <![CDATA[<b> & &amp;]]>\xa0\n</title><title>second</title>
            <dc:creator>Creator</dc:creator><author/>
            <guid isPermaLink="false">id</guid><guid>https://a.example/1</guid>
            <description>teaser</description>
            <content:encoded>one</content:encoded><content:encoded/>
          </item>
          <item><guid>ignored</guid><link></link><pubDate> now </pubDate></item>
          <item/>
        </channel></rss>"""
    first_entry = {
        "title": "Q&A &lt; <b> & &amp;\xa0",
        "author": "",
        "link": "https://a.example/1",
    }
    assert evaluate_expression(spark, parse_feed("value")["entries"], [document]) == [
        [
            NULL_ENTRY | first_entry | {"content": ["one", ""]},
            NULL_ENTRY | {"link": "", "published": "now"},
            NULL_ENTRY,
        ]
    ]


def test_parses_atom_fields(spark):
    document = """
        <feed xmlns="urn:made-up">
          <entry>
            <link rel="replies" href="r"/><link href=" a?b=1&c=2 "/><link rel="alternate" href="z"/>
            <author><uri>u</uri><name>First</name></author><author><name>Second</name></author>
            <updated>later</updated><summary>teaser</summary>
          </entry>
          <entry><published>now</published><content type="html">&lt;p&gt;</content></entry>
        </feed>"""
    assert evaluate_expression(spark, parse_feed("value")["entries"], [document]) == [
        [
            NULL_ENTRY | {"link": "a?b=1&c=2", "author": "First"},
            NULL_ENTRY | {"published": "now", "content": ["<p>"]},
        ]
    ]


def test_declared_entities_are_neither_expanded_nor_fetched(spark, tmp_path):
    external_file = tmp_path / "outside.txt"
    external_file.write_text("must not be read")
    document = (
        f'<!DOCTYPE rss [<!ENTITY a "aaaa"><!ENTITY b SYSTEM "{external_file.as_uri()}">]>'
        "<rss><channel><item><title>&a;&b;</title></item></channel></rss>"
    )
    assert evaluate_expression(
        spark, parse_feed("value")["entries"]["title"], [document]
    ) == [["&a;&b;"]]


def test_reads_feed_files_from_directory(spark, tmp_path):
    feed_url = "https://news.example/rss?q=a+b c&é=%20"
    feed_dir = tmp_path / quote(feed_url, safe="")
    feed_dir.mkdir()
    (feed_dir / "morning.xml").write_text(
        rss(entry(1), entry(2, title="Café")), encoding="utf-8"
    )
    (feed_dir / "broken.xml").write_bytes(b"<rss>\xff")
    os.utime(feed_dir / "morning.xml", (0, NOON.timestamp()))

    entries_df = explode_entries(parse_documents(read_feed_files(spark, str(tmp_path))))

    assert [
        (e["feed_url"], e["fetched_at"], e["title"]) for e in rows_of(entries_df)
    ] == [
        (feed_url, NOON, "Title 1"),
        (feed_url, NOON, "Café"),
    ]


def test_empty_feed_file_is_classified_as_missing(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    for name, content in {
        "empty.xml": "",
        "whole.xml": "<rss/>",
        "_SUCCESS": "",
    }.items():
        (tmp_path / "feed" / name).write_text(content)
    parsed_df = parse_documents(read_feed_files(spark, str(tmp_path)))
    actual = sorted((row["feed_url"], row["verdict"]) for row in rows_of(parsed_df))
    assert actual == [("feed", "missing"), ("feed", "rss")]
