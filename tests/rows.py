"""Builders for small input tables. All texts, URLs and model replies are synthetic."""

import datetime
import json
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import rows_of

NOON = datetime.datetime(2024, 11, 2, 16, tzinfo=datetime.UTC)
TODAY = datetime.date(2024, 11, 2)
FEED_URL = "https://news.example/rss"


def hours(count):
    return datetime.timedelta(hours=count)


def make_arrow_table(schema, rows):
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples, with every column nullable."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.toNullable())


def write_parquet(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def evaluate_expression(spark, expression, values, value_type="string"):
    """Evaluate an expression over the column `value` and return the results in input order."""
    df = make_df(spark, f"place int, value {value_type}", enumerate(values))
    results = rows_of(df.repartition(2).select("place", expression.alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


def assert_expression_results(spark, expression, cases):
    """Assert that an expression over the column `value` maps each key of `cases` to its value."""
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def collect_sorted_column(df, name):
    """Collect a column's values into a sorted list."""
    return sorted(row[name] for row in rows_of(df))


def article(table_id, **values):
    defaults = {
        "extraction_date": TODAY,
        "published_date": NOON,
        "url": f"https://news.example/{table_id}",
        "author": "Desk",
        "title": f"Title {table_id}",
        "content": f"Body {table_id}.",
    }
    return {"table_id": table_id, **defaults, **values}


def entry(entry_id, **values):
    fetched_at = values.get("fetched_at", NOON)
    defaults = {
        "feed_url": FEED_URL,
        "fetched_at": fetched_at,
        "entry_no": 0,
        "published": (fetched_at - hours(1)).isoformat(timespec="seconds"),
        "author": "Desk",
        "link": f"https://news.example/{entry_id}",
        "title": f"Title {entry_id}",
        "content": [f"Body {entry_id}."],
    }
    return {"entry_id": entry_id, **defaults, **values}


def response(response_id, url, html, **values):
    defaults = {"fetched_at": NOON, "status": 200, "redirect_to": None}
    return {"response_id": response_id, "url": url, "html": html, **defaults, **values}


def _make_xml_elements(name, values):
    return "".join(
        f"<{name}>{escape(value)}</{name}>" for value in values if value is not None
    )


def rss(*entries):
    def render_item(fields):
        tag_to_field = {
            "pubDate": "published",
            "dc:creator": "author",
            "link": "link",
            "title": "title",
        }
        scalar_elements = "".join(
            _make_xml_elements(tag, [fields[name]])
            for tag, name in tag_to_field.items()
        )
        return f"<item>{scalar_elements}{_make_xml_elements('content:encoded', fields['content'] or ())}</item>"

    return f"<rss><channel><title>News</title>{''.join(map(render_item, entries))}</channel></rss>"


def make_document(fetch_id, *entries, **values):
    defaults = {"feed_url": FEED_URL, "fetched_at": NOON, "xml": rss(*entries)}
    return {"fetch_id": fetch_id, **defaults, **values}


def make_reply_body(arguments, name="summarize"):
    function_call = {"name": name, "arguments": arguments}
    return json.dumps({"choices": [{"message": {"function_call": function_call}}]})


def make_summary_body(summary):
    return make_reply_body(json.dumps({"summary": summary}))
