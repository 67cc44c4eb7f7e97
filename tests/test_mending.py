"""Tests for landing table repairs, inserts by column name and prompt templates. Data is synthetic."""

import pytest

from feedlake.operators.pages import StoredPages
from feedlake.operators.prompts import Instructions, fill_template
from feedlake.operators.redirects import find_reachable_urls
from feedlake.plans.loading import insert_rows
from feedlake.plans.repair import repair_landing
from feedlake.schemas import LANDING_SCHEMA, WEB_PAGES_SCHEMA
from feedlake.sources.landing import LandingTable
from feedlake.sources.table import Table
from tests.rows import article, collect_sorted_column, make_df, response


def test_repair_follows_redirects_and_is_idempotent(spark, tmp_path):
    landing = LandingTable(spark, str(tmp_path / "landing"))
    placeholder_fields = {"title": "Unknown title", "content": " "}
    rows = [
        article(1, url="a://townforum", **placeholder_fields),
        article(2, url="a://page", **placeholder_fields),
    ]
    landing.load_history(
        make_df(spark, LANDING_SCHEMA, [*rows, article(3, url="a://page")])
    )
    responses = [
        response(1, "a://townforum", None, status=301, redirect_to="a://page"),
        response(2, "a://page", "<title>Title</title><h1>Heading</h1><p>Text</p>"),
    ]
    pages = StoredPages(make_df(spark, WEB_PAGES_SCHEMA, responses))

    assert collect_sorted_column(repair_landing(landing, pages), "table_id") == [1, 2]

    stored_rows = sorted(
        landing.read().select("table_id", "title", "content").collect()
    )
    assert stored_rows == [
        (1, "Heading", "Text"),
        (2, "Title", "Text"),
        (3, "Title 3", "Body 3."),
    ]
    loads_before = landing.loads()
    unreadable_df = pages.responses.filter("raise_error('no page is needed') IS NULL")
    assert repair_landing(landing, StoredPages(unreadable_df)).isEmpty()
    assert landing.loads() == loads_before


def test_follows_redirect_chains_only_from_input_urls(spark):
    hops = ["ab", "bc", "ca", "xy", "yz", "12", "23", "34", "45"]
    responses = [
        response(n, a, None, status=302, redirect_to=b) for n, (a, b) in enumerate(hops)
    ]
    urls_df = make_df(spark, "url string", [("a",), ("a",), ("1",)])
    reachable_df = find_reachable_urls(
        urls_df, make_df(spark, WEB_PAGES_SCHEMA, responses), max_hops=3
    )
    assert collect_sorted_column(reachable_df, "url") == [*"1234abc"]


def test_rejected_insert_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), "n int NOT NULL, note string")
    table.create()
    insert_rows(make_df(spark, "n int", [(1,)]), table.path)
    with pytest.raises(ValueError, match="no table"):
        insert_rows(make_df(spark, "n int", [(2,)]), str(tmp_path / "other"))
    with pytest.raises(ValueError, match="no column rank"):
        insert_rows(make_df(spark, "n int, rank int", [(2, 2)]), table.path)
    with pytest.raises(Exception, match="null in required column n"):
        insert_rows(make_df(spark, "n int", [(2,), (None,)]), table.path)
    assert table.read().collect() == [(1, None)]


def test_insert_into_landing_table_generates_keys(spark, tmp_path):
    landing = LandingTable(spark, str(tmp_path / "landing"))
    landing.load_history(make_df(spark, LANDING_SCHEMA, [article(7)]))
    insert_rows(
        make_df(spark, LANDING_SCHEMA, [article(1)]).drop("table_id", "content"),
        landing.path,
    )
    existing_key, new_key = collect_sorted_column(landing.read(), "table_id")
    assert existing_key == 7 < new_key


@pytest.mark.parametrize(
    "template", ["{", "a}b", "{}", "{Text}", "{n}", "{{text}", "{te{xt}"]
)
def test_rejects_invalid_template_even_for_empty_input(spark, template):
    with pytest.raises(ValueError, match="template"):
        fill_template(make_df(spark, "text string, n int", []), template)


def test_instructions_can_wrap_input_text(spark):
    requests_df = make_df(
        spark, "stage string, text string", [("map", "{a} $1"), ("reduce", "b")]
    )
    prompt = Instructions(
        map="Read {{{text}}}, then sum up.", reduce="Merge {all}:"
    ).prompt()
    prompts = collect_sorted_column(
        requests_df.select(prompt.alias("prompt")), "prompt"
    )
    assert prompts == ["Merge {all}:\n\nb", "Read {{a} $1}, then sum up."]
