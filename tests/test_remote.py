"""Tests for the HTTP and chat clients. Sites, replies and the API key are fake; nothing is sent."""

import datetime
import io
import json
import os
import uuid
from collections import Counter

import pytest
import requests
from pyspark.sql.functions import lit

from feedlake.functions.replies import extract_summary
from feedlake.operators.pages import fetch_pages
from feedlake.operators.summaries import SummaryPipeline
from feedlake.settings import SummaryLimits
from feedlake.sources.chat import ChatModel, HostedSummarizer, HttpPost, reply_log
from feedlake.sources.web import HttpGet, decode_body
from tests.comparing import rows_of
from tests.rows import (
    assert_expression_results,
    collect_sorted_column,
    entry,
    make_df,
    make_reply_body,
    rss,
    make_summary_body,
)


@pytest.fixture
def calls(tmp_path):
    """Return a directory where workers record each request as a separate file."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    return calls_dir


def count_requests(calls_dir):
    return Counter(path.read_text() for path in calls_dir.iterdir())


def make_stub_response(content, content_type="text/html"):
    response = requests.Response()
    response.status_code, response.raw = 200, io.BytesIO(content)
    response.headers["Content-Type"] = content_type
    return response


def test_fetch_pages_requests_each_valid_url_once(spark):
    requested_urls = []

    def fake_source(urls_df):
        requested_urls.extend(collect_sorted_column(urls_df, "url"))
        return urls_df.selectExpr("*", "200 AS status", "upper(url) AS html")

    links_df = make_df(spark, "url string", [("a://b",), ("a://b",), ("/c",), (None,)])
    assert rows_of(fetch_pages(links_df, fake_source).sort("url")) == [
        {"url": "/c", "status": None, "body": None, "error": "invalid_url"},
        {"url": "a://b", "status": 200, "body": "A://B", "error": None},
    ]
    assert requested_urls == ["a://b"]


def test_downloads_enforce_timeout_and_size_limit(monkeypatch):
    monkeypatch.setattr(
        requests, "get", lambda url, **kwargs: make_stub_response("é".encode() * 50)
    )
    assert HttpGet()("https://a.example") == (200, "é" * 50)
    with pytest.raises(ValueError, match="larger than"):
        HttpGet(max_bytes=99)("https://a.example")
    with pytest.raises(TimeoutError):
        HttpGet(timeout_seconds=-1)("https://a.example")


def test_decodes_body_with_declared_charset():
    assert decode_body(b"\xe9", "text/html; charset=ISO-8859-1") == "é"
    assert decode_body(b'<?xml encoding="cp1252"?>\x80', "text/xml").endswith("€")
    assert decode_body(b"\xc3\xa9\xff", "text/html; charset=unheard-of") == "é\ufffd"


def test_api_key_is_sent_in_header_and_omitted_from_repr(monkeypatch):
    request_kwargs = {}

    def fake_post(url, **kwargs):
        request_kwargs.update(kwargs)
        return make_stub_response(b"{}")

    monkeypatch.setattr(requests, "post", fake_post)
    monkeypatch.setenv("CHAT_API_KEY", "made-up-key")
    http_post = HttpPost("https://chat.example/completions")
    assert http_post('{"a": 1}') == (200, "{}")
    assert request_kwargs["headers"]["Authorization"] == "Bearer made-up-key"
    assert "made-up-key" not in repr(http_post)


def test_extract_summary_requires_well_formed_reply_with_string_summary(spark):
    cases = {
        make_summary_body(" Two\nlines 🚧 "): " Two\nlines 🚧 ",
        make_summary_body(""): "",
        make_summary_body("7"): "7",
        f" {make_reply_body(' {"tone": [1], "summary": "a"}\n')}\n": "a",
        make_summary_body(7): None,
        make_summary_body(True): None,
        make_summary_body("a") + "}": None,
        make_summary_body("a") + ", 1": None,
        make_summary_body("a")[:-1]: None,
        f"[{make_summary_body('a')}]": None,
        make_reply_body('{"summary": "a"} and more'): None,
        make_reply_body('{"Summary": "a"}'): None,
        make_reply_body('{"summary": "a"}', name="Summarize"): None,
        make_summary_body("a") + ',"end"] <html>': None,
        make_summary_body("a") + ',{"seal": "end"}]}': None,
        make_reply_body('{"summary":"s"},"end"'): None,
        make_reply_body('{"summary":"s","x":1,"x":2}'): "s",
        make_summary_body("a")[:-1] + ', "usage": {"n": 1, "n": 2}}': "a",
        make_summary_body("a")[:-2] + ", 7]}": "a",
        make_summary_body("a")[:-1] + ', "x": [1,]}': None,
        make_summary_body("a")[:-1] + ', "x": NaN}': None,
        make_reply_body("{'summary': 'a'}"): None,
        make_reply_body({"summary": "a"}): None,
    }
    assert_expression_results(spark, extract_summary(lit(200), "value"), cases)


def test_hosted_summarizer_retries_failures_and_caches_successful_replies(
    spark, tmp_path, calls
):
    template = make_summary_body("WORD")

    def fake_post(payload):
        request = json.loads(payload)
        assert (request["model"], request["function_call"]) == (
            "test",
            {"name": "summarize"},
        )
        word = request["messages"][0]["content"].split()[-1]
        is_first_attempt = not any(calls.glob(f"{word}-*"))
        (calls / f"{word}-{uuid.uuid4().hex}").write_text(word)
        if word == "hopeless" or (word == "flaky" and is_first_attempt):
            return 429, "Try again."
        return 200, template.replace("WORD", word.upper())

    texts = ["it is fine", "it is fine", "it is flaky", "it is hopeless", "short"]
    articles_df = make_df(spark, "table_id bigint, content string", enumerate(texts))
    model = ChatModel("test", fake_post, tasks=2)
    log = reply_log(spark, str(tmp_path / "log"))

    def run_pipeline(attempts):
        summarizer = HostedSummarizer(model, log, attempts=attempts, pause_seconds=0)
        summaries_df = SummaryPipeline(
            summarizer, limits=SummaryLimits(min_words=2)
        ).stuffed(articles_df)
        return [
            (row["status"], row["summary"])
            for row in rows_of(summaries_df.sort("table_id"))
        ]

    expected = [("ok", "FINE")] * 2 + [
        ("ok", "FLAKY"),
        ("failed", None),
        ("too_short", None),
    ]
    assert run_pipeline(attempts=2) == expected
    assert count_requests(calls) == {"fine": 1, "flaky": 2, "hopeless": 2}
    assert run_pipeline(attempts=1) == expected
    assert count_requests(calls) == {"fine": 1, "flaky": 2, "hopeless": 3}


def test_worker_crash_loses_at_most_one_batch_of_replies(spark, tmp_path, calls):
    reply_body = make_summary_body("done")
    crash_marker = tmp_path / "blown"

    def fake_post(payload):
        if len(list(calls.iterdir())) == 15 and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        (calls / uuid.uuid4().hex).write_text(payload)
        return 200, reply_body

    texts_df = spark.range(20).selectExpr("id", "'map' AS stage", "string(id) AS text")
    log = reply_log(spark, str(tmp_path / "log"))
    summarizer = HostedSummarizer(
        ChatModel("test", fake_post, tasks=1, threads=1), log, prompts_per_load=10
    )
    with pytest.raises(Exception, match="crashed"):
        summarizer(texts_df, ["id"])
    assert log.read().count() == 10
    assert (
        collect_sorted_column(summarizer(texts_df, ["id"]), "summary") == ["done"] * 20
    )
    assert count_requests(calls).total() == 25
