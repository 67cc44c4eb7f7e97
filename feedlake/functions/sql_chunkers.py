"""Word-based chunkers as SQL table functions, for use with LATERAL:

    SELECT table_id, chunk.* FROM articles, LATERAL chunk_recursive(content, overlap => 30) chunk

They produce the same chunks as `tokenizers.WORD_TOKENIZER`. Spark cannot register a `Column` as a
function, so the logic is reimplemented in SQL. Catalyst inlines each call as a single generator
over the input rows, with no join, shuffle or Python worker.
"""

from pyspark.sql import SparkSession

from feedlake.functions.packing import PIECES_PER_FOLD, SPANS_SCHEMA
from feedlake.functions.text import BLANK_LINE, WHITE_SPACE, WORD
from feedlake.functions.tokenizers import FALLBACK_SPLIT_PATTERNS
from feedlake.settings import DEFAULT_SUMMARY_LIMITS, SummaryLimits


def register_chunkers(
    spark: SparkSession, limits: SummaryLimits = DEFAULT_SUMMARY_LIMITS
) -> None:
    """Register `chunk_by_separator(body, max_tokens)` and `chunk_recursive`, which adds `overlap`.

    Both return `chunk_no` (0-based), `text` and `n_tokens`, and no rows for a null or blank body.
    Default sizes come from `limits`. The functions are session-scoped.
    """
    common_params = f"body STRING, max_tokens INT DEFAULT {limits.chunk}"
    definitions = {
        f"chunk_by_separator({common_params})": _paragraph_chunks_sql(),
        f"chunk_recursive({common_params}, overlap INT DEFAULT {limits.overlap})": _recursive_chunks_sql(),
    }
    for signature, chunks_sql in definitions.items():
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {signature}
            RETURNS TABLE (chunk_no INT, text STRING, n_tokens BIGINT)
            RETURN SELECT inline(transform({chunks_sql}, (c, i) -> struct(i, c.text, c.n_tokens)))
            """)


def string_literal(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    escaped = (
        c if c.isalnum() or ord(c) > 0xFFFF else f"\\u{ord(c):04x}" for c in text
    )
    return "'" + "".join(escaped) + "'"


def _paragraph_chunks_sql() -> str:
    paragraphs = _measured(
        f"array_remove(split(body, {string_literal(BLANK_LINE)}), '')"
    )
    return _pack_chunks_sql(paragraphs, BLANK_LINE, overlap="0")


def _recursive_chunks_sql() -> str:
    pieces = "array(chunk)"
    for pattern in FALLBACK_SPLIT_PATTERNS:
        splits = _measured(f"split(piece.text, {string_literal(pattern)})")
        pieces = _split_oversized_sql(pieces, "piece", splits)
    return _split_oversized_sql(
        _paragraph_chunks_sql(), "chunk", _pack_chunks_sql(pieces, "", "overlap")
    )


def _measured(texts: str) -> str:
    n_tokens = f"bigint(regexp_count(text, {string_literal(WORD)}))"
    return f"transform({texts}, text -> struct(text, {n_tokens} AS n_tokens))"


def _split_oversized_sql(pieces: str, lambda_var: str, splits: str) -> str:
    lambda_body = (
        f"if({lambda_var}.n_tokens > max_tokens, {splits}, array({lambda_var}))"
    )
    return f"flatten(transform({pieces}, {lambda_var} -> {lambda_body}))"


def _pack_chunks_sql(pieces: str, separator: str, overlap: str) -> str:
    """Build SQL that packs `(text, n_tokens)` pieces into trimmed, non-empty chunks."""
    joined = f"array_join({_slice_field_sql('text', 'span.start', 'span.length')}, {string_literal(separator)})"
    texts = f"transform({_pack_spans_sql(overlap)}, span -> btrim({joined}, {string_literal(WHITE_SPACE)}))"
    chunks = _measured(f"array_remove({texts}, '')")
    return (
        f"transform(array({pieces}), pieces -> if(pieces IS NULL, NULL, {chunks}))[0]"
    )


def _slice_field_sql(field: str, start: str, length: str) -> str:
    return f"transform(array_repeat({start}, {length}), (base, k) -> pieces[base + k].{field})"


def _pack_spans_sql(overlap: str) -> str:
    """Build the SQL equivalent of `packing.pack_spans` over the bound `pieces` token counts."""

    def make_span(start: str, length: str, total: str) -> str:
        return f"struct({start} AS start, {length} AS length, {total} AS total)"

    def make_state(closed: str, current: str) -> str:
        return f"struct({closed} AS closed, {current} AS open)"

    def extend_span(span: str) -> str:
        return make_span(f"{span}.start", f"{span}.length + 1", f"{span}.total + n")

    empty_spans = f"CAST(array() AS {SPANS_SCHEMA})"
    fits_overlap = f"{overlap} > 0 AND t.total <= least({overlap}, max_tokens - n)"
    next_span = f"""
        aggregate(
            {_slice_field_sql("n_tokens", "s.open.start", "s.open.length")},
            s.open,
            (t, m) -> if({fits_overlap}, t, {make_span("t.start + 1", "t.length - 1", "t.total - m")}),
            t -> {extend_span("t")}
        )"""
    return f"""
        aggregate(
            sequence(0, size(pieces), {PIECES_PER_FOLD}),
            {make_state(empty_spans, make_span("0", "0", "0L"))},
            (done, place) -> aggregate(
                {_slice_field_sql("n_tokens", "place", f"least(size(pieces) - place, {PIECES_PER_FOLD})")},
                {make_state(empty_spans, "done.open")},
                (s, n) -> if(
                    s.open.total + n <= max_tokens,
                    {make_state("s.closed", extend_span("s.open"))},
                    {make_state("array_append(s.closed, s.open)", next_span)}
                ),
                s -> {make_state("concat(done.closed, s.closed)", "s.open")}
            ),
            done -> array_append(done.closed, done.open)
        )"""
