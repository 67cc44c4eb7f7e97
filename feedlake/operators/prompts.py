"""Prompt templates and request tables for summarization with a chat model."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from feedlake.functions.binding import evaluate_once
from feedlake.functions.text import BLANK_LINE
from feedlake.functions.tokenizers import Tokenizer
from feedlake.operators.summaries import may_exceed_context, summary_route
from feedlake.settings import DEFAULT_SUMMARY_LIMITS, SummaryLimits

_TEMPLATE_PART = re.compile(
    r"(?P<text>[^{}]+)|(?P<brace>[{}])(?P=brace)|\{(?P<name>[^{}]*)\}|[{}]"
)


def fill_template(df: DataFrame, template: str) -> DataFrame:
    """Add a `prompt` column by replacing each {name} placeholder with that string column's value.

    Doubled braces escape literal braces; an unmatched brace or unknown name raises immediately.
    Values are inserted verbatim, and any null value makes the prompt null.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumn("prompt", _render_template(template, string_columns))


def _render_template(template: str, column_names: Sequence[str]) -> Column:
    def render_part(match: re.Match) -> Column:
        if match["name"] in column_names:
            return col("`" + match["name"].replace("`", "``") + "`")
        if not (literal := match["text"] or match["brace"]):
            raise ValueError(f"{match[0]!r} in the template names no string column")
        return lit(literal)

    return concat(lit(""), *map(render_part, _TEMPLATE_PART.finditer(template)))


@dataclass(frozen=True)
class Instructions:
    """Model instructions for a whole article, a single chunk (map) and partial summaries (reduce).

    An instruction containing {text} is a template for the whole prompt, as in `fill_template`.
    Any other instruction is used literally, followed by a blank line and the text.
    """

    article: str = "Summarize this article in 250-300 words:"
    map: str = "Name the main themes of this passage:"
    reduce: str = "Merge these summaries into one:"

    def prompt(self) -> Column:
        """Build the prompt for each row's `stage`, inserting its `text` verbatim."""

        def render_prompt(instruction: str) -> Column:
            if "{text}" in instruction:
                return _render_template(instruction, ["text"])
            return concat(lit(instruction + BLANK_LINE), "text")

        stage = col("stage")
        return (
            when(stage == "article", render_prompt(self.article))
            .when(stage == "map", render_prompt(self.map))
            .when(stage == "reduce", render_prompt(self.reduce))
        )


DEFAULT_INSTRUCTIONS = Instructions()


def build_initial_requests(
    articles: DataFrame,
    tokenizer: Tokenizer,
    limits: SummaryLimits = DEFAULT_SUMMARY_LIMITS,
    instructions: Instructions = DEFAULT_INSTRUCTIONS,
) -> DataFrame:
    """Build the requests that depend on no earlier response, with `stage`, `chunk_no` and `prompt`.

    An article that fits the context window yields one 'article' request, and a longer one yields
    a 'map' request per chunk. Columns other than `content` are passed through.
    """
    passthrough_cols = [name for name in articles.columns if name != "content"]
    long_content = when(may_exceed_context("content", limits), col("content"))
    route = summary_route(tokenizer.count(long_content), limits)
    chunks = tokenizer.chunks("content", limits.chunk, limits.overlap)
    plan = struct((route == "stuff").alias("fits"), chunks["text"].alias("chunks"))
    chunked = articles.select(
        *passthrough_cols, evaluate_once(plan).alias("plan")
    ).select(*passthrough_cols, "plan.*")
    single_chunk = array(array_join("chunks", BLANK_LINE))
    texts = when(col("fits"), single_chunk).otherwise(col("chunks"))
    requests = chunked.select(
        *passthrough_cols,
        expr("if(fits, 'article', 'map')").alias("stage"),
        posexplode(texts).alias("chunk_no", "text"),
    )
    return requests.withColumn("prompt", instructions.prompt()).drop("text")


def build_reduce_requests(
    documents: DataFrame, instructions: Instructions = DEFAULT_INSTRUCTIONS
) -> DataFrame:
    """Build a 'reduce' request for each article whose partial summaries are `complete`."""
    requests = documents.filter("complete").selectExpr(
        "table_id", "'reduce' AS stage", "0 AS chunk_no", "text"
    )
    return requests.withColumn("prompt", instructions.prompt()).drop("text")
