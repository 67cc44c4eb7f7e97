"""Small synthetic corpora and plain Python reference implementations of the operators."""

import itertools
import random
import re
import string
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from feedlake.llm.queries import CORPUS_TABLES
from tests.rows import make_df

DOCUMENTS_SCHEMA = CORPUS_TABLES["documents"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "12 34",
    "\x00 nul \xa0 no-break \u2028 line \x1c separator \x85",
    "İstanbul ǅ ẞ 漢字かな 😀👩\u200d🔬 e\u0301",
    "<s> </s> <unk> <0x41> \ufffd",
]

# Column names that operators use internally, plus one that needs backtick quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "size",
    "count",
    "key",
    "group",
    "_share",
    "_range",
    "draw",
    "a.b",
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, texts):
    rows = [(i, text, "en", "test", len(text or "")) for i, text in enumerate(texts)]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def add_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def has_clashing_columns(row):
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def sample(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/sf0.01/{table_name}.parquet").to_pylist()


def query_duckdb(sql, data_dir):
    """Run a DuckDB query over the Parquet tables that Spark wrote to a directory."""
    connection = duckdb.connect()
    for table_path in data_dir.glob("*.parquet"):
        connection.read_parquet(f"{table_path}/*.parquet").create_view(table_path.stem)
    result = connection.sql(sql)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def generate_text(seed, n_words, letters="etaoinshrdlu"):
    rng = random.Random(seed)
    words = (rng.choices(letters, k=rng.randint(3, 8)) for _ in range(n_words))
    return " ".join(map("".join, words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def build_shingles(text, width):
    words = split_words((text or "").translate(_ASCII_LOWERCASE_MAP))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold_pct):
    """Return the intersection size of each key pair that meets the Jaccard similarity threshold."""
    pairs = itertools.combinations(sorted(sets), 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    return {
        (a, b): n_common
        for a, b, n_common in overlaps
        if n_common
        and 100 * n_common >= threshold_pct * (len(sets[a]) + len(sets[b]) - n_common)
    }


def find_connected_components(sets, threshold_pct):
    """Map each key to the smallest key in its connected component."""
    labels = {key: key for key in sets}
    edges = find_similar_pairs(sets, threshold_pct)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
