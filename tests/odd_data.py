"""Generate a small, fully synthetic edge-case dataset that is far dirtier than real feeds.

It covers cases missing from the sample data: skewed keys that hold a third of a table, exact ties,
invalid model rows, texts with no split points, and deliberately malformed XML, HTML and JSON.
"""

import datetime
import math
import random

from feedlake.schemas import INPUT_SCHEMAS
from feedlake.settings import BOILERPLATE_PREFIXES
from tests import rows
from tests.rows import hours

# Daylight saving time ends in the newsroom's time zone one hour after this timestamp.
BASE_TIMESTAMP = datetime.datetime(2024, 11, 3, 5, tzinfo=datetime.UTC)

NOUNS = [
    "harbor",
    "council",
    "bridge",
    "café",
    "straße",
    "озеро",
    "𠀠𠃯",
    "42",
    "x",
    "½",
]
NOUNS += [f"topic{number}" for number in range(14)]
ADJECTIVES = ["old", "grand", "quiet"]
STOP_WORDS = ["the", "of", "and"]
WORDS = [
    *NOUNS,
    *ADJECTIVES,
    *STOP_WORDS,
    "Harbor",
    "OLD",
    "Upper",
    "Quenvia",
    "Émile",
    "runs",
]
BETWEEN = [" "] * 24 + [". ", "! ", "?\t", ", ", *"-_\u0301\xa0\u2028", " 🚧 ", "\\'"]
SEPARATORS = ["\n", "\n\n", "\n\n\n", "\r\n", ".\n\n \n\n", "... ", " {0} %s $1 "]

PINNED_URL = "https://www.tv77.example/pinned"
LINKS = [f"https://site{number % 3}.example/{number}" for number in range(24)]
LINKS += [f"https://a.townforum.example/{number}?via=tv77" for number in range(4)]
LINKS += [
    "HTTPS://SITE0.EXAMPLE:80/0",
    "https://a_b.example/x y",
    "/relative",
    "",
    "Unknown link",
]
FEED_URLS = [f"https://site{number}.example/rss" for number in range(6)]

HTML_FRAGMENTS = [
    "<p>",
    "<P class='a>b'>",
    "</p>",
    "</P >",
    "</div>",
    "</li>",
    "<b>",
    "</b>",
    "<br/>",
]
HTML_FRAGMENTS += [
    "<pre>",
    "<!-- <p>no</p> -->",
    "<script>a<b;'</p><h1>'</script>",
    "<style>p{}</style>",
]
HTML_FRAGMENTS += [
    "<title> A &amp; B </title>",
    "<h1>Head <i>line</i></h1>",
    "<H1 id=x></H1>",
    "1 < 2",
]
HTML_FRAGMENTS += [
    "&amp;lt;",
    "&nbsp;",
    "&#x1F6A7;",
    "&#150;",
    "&eacute;",
    "&bogus;",
    "&copy ",
    " \n ",
]


def _skewed_choice(rng, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_text(rng, n_words, delimiters=(*BETWEEN, *SEPARATORS)):
    vocabulary = rng.sample(WORDS, 12)
    return "".join(
        rng.choice(vocabulary) + rng.choice(delimiters) for _ in range(n_words)
    )


def _random_html(rng):
    fragments = [
        *HTML_FRAGMENTS,
        "<p>",
        "<p>",
        *(_random_text(rng, 3, [" "]) for _ in range(8)),
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(16)))


def _random_timestamp(rng):
    return BASE_TIMESTAMP + hours(
        rng.choice([-73, -48, -25, -24, -1, 0, 0, 1, 2, 24, 25, 50])
    )


def _random_published_date(rng, fetched_at):
    one_second = datetime.timedelta(seconds=1)
    age = rng.choice(
        [-one_second, hours(0), hours(3), hours(3), hours(24), hours(24) + one_second]
    )
    tz = datetime.timezone(hours(rng.choice([0, -5, 5.5, -0.5, 23])))
    published_at = (fetched_at - age).astimezone(tz)
    parseable = [
        published_at.isoformat(),
        f"{published_at:%a, %d %b %Y %H:%M:%S %z}".lower(),
    ]
    unparseable = [
        None,
        "",
        f"{published_at:%a, %d %b %Y %H:%M:%S} GMT",
        "2024-02-30T10:00:00Z",
    ]
    return rng.choice(parseable * 8 + unparseable)


def _random_entry(rng, entry_id, fetched_at):
    return rows.entry(
        entry_id,
        feed_url=_skewed_choice(rng, FEED_URLS[0], FEED_URLS[:5]),
        fetched_at=fetched_at,
        published=_random_published_date(rng, fetched_at),
        author=rng.choice(["Desk"] * 8 + ["", None]),
        link=_skewed_choice(rng, PINNED_URL, [*LINKS, None, None]),
        title=rng.choice(["Road closed", "Road closed", "road closed", "", None]),
        content=rng.choice(
            [None, [], [None, "x"], [""], ["Same."], ["Same."], [_random_html(rng)]]
        ),
    )


def _generate_documents(rng):
    for fetch_id in range(60):
        fetched_at = _random_timestamp(rng)
        xml = rows.rss(
            *(_random_entry(rng, 0, fetched_at) for _ in range(rng.randrange(5)))
        )
        malformed = [None, " \n", xml[:-9], f"{xml}junk", "<html/>", xml.upper()]
        recoverable = [f"\ufeff \n{xml}", xml.replace("News", "Q&A &nbsp;")]
        yield rows.make_document(
            fetch_id,
            feed_url=_skewed_choice(
                rng, FEED_URLS[0], [*FEED_URLS[:4], "https://unlisted.example/"]
            ),
            fetched_at=fetched_at,
            xml=rng.choice([xml] * 6 + recoverable + malformed),
        )


def _responses(rng):
    for i in range(120):
        yield rows.response(
            i,
            _skewed_choice(rng, PINNED_URL, LINKS[4:]),
            rng.choice([_random_html(rng)] * 6 + [None]),
            fetched_at=_random_timestamp(rng),
            status=rng.choice([200] * 6 + [404, None, 301, 304]),
            redirect_to=rng.choice([None, PINNED_URL, *LINKS[:6]]),
        )
    for hop in range(34):
        url, target_url = (f"https://chain.example/{i}" for i in (hop, hop + 1))
        yield rows.response(1_000 + hop, url, None, status=308, redirect_to=target_url)
    loop_url = "https://loop.example/"
    yield rows.response(2_000, loop_url, "", status=302, redirect_to=loop_url)


def _generate_articles(rng):
    duplicate_text = _random_text(rng, 320)
    edge_cases = [None, "", " \x1f\n", "?!", "void", "up down", *BOILERPLATE_PREFIXES]
    edge_cases += [
        f"{whitespace}{BOILERPLATE_PREFIXES[0]} rest" for whitespace in ("", " ", "\n")
    ]
    edge_cases += [
        _random_text(rng, size, [" "]) for size in (249, 250, 301, 512, 513, 1_001)
    ]
    edge_cases += [
        _random_text(rng, 1_200, [","]),
        _random_text(rng, 16_385, BETWEEN),
        "w" * 5_000,
    ]
    for i in range(150):
        day_offset = 3 if i < len(edge_cases) else _skewed_choice(rng, 3, [-9, 0, 1, 3])
        content = _skewed_choice(
            rng, duplicate_text, [_random_text(rng, size) for size in (6, 40, 280)]
        )
        unique_url = (
            f"https://site{_skewed_choice(rng, 0, range(3))}.example/archive/{i}"
        )
        yield rows.article(
            2**40 + 7 * i,
            extraction_date=rows.TODAY + datetime.timedelta(days=day_offset),
            published_date=_random_timestamp(rng) + hours(24 * day_offset),
            url=rng.choice(
                [unique_url] * 6 + [rng.choice(LINKS), "Unknown link", PINNED_URL]
            ),
            title=rng.choice(["Road closed", " It\\'s\nopen - ", "a -\t", "", "--"]),
            content=edge_cases[i] if i < len(edge_cases) else content,
        )


def _generate_replies(rng, articles):
    valid_body = rows.make_summary_body("Fine.")
    invalid_bodies = [
        None,
        "",
        "<html>",
        valid_body[:-2],
        f"{valid_body} x",
        valid_body.replace('"', "'"),
        "[]",
        "null",
    ]
    invalid_bodies += [
        rows.make_summary_body(value) for value in (None, 7, ["a"], {"a": "b"})
    ]
    invalid_bodies += [
        rows.make_reply_body(arguments)
        for arguments in ('{"summary": "a', {"summary": "a"})
    ]
    invalid_bodies += [
        rows.make_reply_body('{"summary": "a"}', name="answer"),
        rows.make_reply_body('"a"'),
    ]
    requests = [(row["table_id"], "article", 0) for row in rng.choices(articles, k=120)]
    requests += [
        (row["table_id"], "map", i) for row in articles[30:50] for i in range(2)
    ]
    requests += [(articles[60]["table_id"], "map", i) for i in range(0, 2_400, 30)]
    requests += [(1, "map", 0)] * 60
    for reply_id, request in enumerate(requests):
        summary = _random_text(
            rng, rng.choice([0, 5, 290, 290]) if reply_id != 200 else 3_100
        )
        body = rng.choice(
            [rows.make_summary_body(summary)] * 3 + [rng.choice(invalid_bodies)]
        )
        status = rng.choice([200] * 8 + [None, 429])
        yield (reply_id, *request, _random_timestamp(rng), status, body)


def _generate_model_tables(rng):
    def random_vector():
        return [rng.gauss(0, 1) for _ in range(32)]

    shared_vector = random_vector()
    up_vector = random_vector()
    vectors = {
        term: random_vector() for term in [*NOUNS, *ADJECTIVES, "the", "quenvia"]
    }
    vectors |= {
        "harbor": shared_vector,
        "bridge": shared_vector,
        "up": up_vector,
        "down": [-x for x in up_vector],
    }
    vectors |= {
        "void": [0.0] * 32,
        "runs": random_vector()[:31],
        "émile": [math.nan] * 32,
    }
    vectors |= {"upper": [None] * 32, "quiet": [math.inf] * 32}
    weights = [0.0, 0.25, 0.25, 0.5, -0.25, -1.0, math.nan, -math.inf]
    pos_tags = {**dict.fromkeys(NOUNS[:6], "NOUN"), **dict.fromkeys(ADJECTIVES, "ADJ")}
    pos_tags |= {
        "the": "DET",
        "of": "ADP",
        "runs": "VERB",
        "quenvia": "PROPN",
        "-": "NOUN",
    }
    focus_terms = [
        "quenvia",
        "quenvia",
        "Upper Quenvia",
        "the harbor",
        "old old",
        "nowhere",
        "...",
        "",
    ]
    return {
        "term_vectors": vectors.items(),
        "tag_lexicon": pos_tags.items(),
        "emotion_weights": [
            (term, label, rng.choice(weights))
            for term in [*NOUNS[:12], "the"]
            for label in rng.sample(["joy", "anger", "Zeal", "neutral"], 2)
        ],
        "stop_words": [(term,) for term in STOP_WORDS],
        "focus_terms": [(term,) for term in focus_terms],
    }


def write_edge_case_data(output_dir, seed=7):
    """Write edge-case data for all input tables to `output_dir` and return its path."""
    rng = random.Random(seed)
    entries = [
        _random_entry(rng, 2**33 + i, _random_timestamp(rng)) for i in range(300)
    ]
    articles = list(_generate_articles(rng))
    replies = list(_generate_replies(rng, articles))
    voted_article_ids = [row["table_id"] for row in articles[:90]] + [1]
    labels = ["joy", "Joy", "anger", None]
    rows_by_table = {
        "feeds": [
            (url,)
            for url in [*FEED_URLS, FEED_URLS[0], f"{FEED_URLS[1]} ", "no scheme"]
        ],
        "feed_documents": _generate_documents(rng),
        "feed_entries": [*entries, *entries[:20], *[entries[25]] * 150],
        "web_pages": _responses(rng),
        "landing": articles,
        "model_replies": replies + replies[::5],
        "emotion_votes": [
            (rng.choice(voted_article_ids), rng.randrange(3), rng.choice(labels))
            for _ in range(250)
        ],
        **_generate_model_tables(rng),
    }
    for name, schema in INPUT_SCHEMAS.items():
        rows.write_parquet(output_dir / f"{name}.parquet", schema, rows_by_table[name])
    return str(output_dir)


def write_empty_data(output_dir):
    """Write an empty Parquet file for each input table to `output_dir` and return its path."""
    for name, schema in INPUT_SCHEMAS.items():
        rows.write_parquet(output_dir / f"{name}.parquet", schema, [])
    return str(output_dir)
