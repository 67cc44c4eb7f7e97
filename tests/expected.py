"""Plain Python reference implementations for queries that have no SQL equivalent.

Each method is named after its query and returns rows as dicts. Columns with unspecified values,
such as generated keys, are omitted.
"""

import datetime
import itertools
from collections import defaultdict

import duckdb
import pyarrow as pa


def select_fields(row, *names, **extra_fields):
    return {**{name: row[name] for name in names}, **extra_fields}


def group(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def observation_sort_key(entry):
    return entry["fetched_at"], entry["entry_id"]


def content_route(entry):
    link = entry["link"] or ""
    if entry["content"] and "townforum" in link:
        return "forum"
    return "entry" if entry["content"] and "tv77" not in link else "page"


def summary_route(n_tokens):
    return "stuff" if n_tokens < 16_385 else "map_reduce"
