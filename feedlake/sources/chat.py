"""Summarizer backed by a hosted chat model with a chat-completions endpoint."""

import json
import os
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import requests
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, min_by, struct, when, xxhash64

from feedlake.functions.replies import FUNCTION_NAME, SUMMARY_FIELD, extract_summary
from feedlake.functions.text import fingerprint
from feedlake.operators.partitioning import iter_batches
from feedlake.operators.prompts import Instructions
from feedlake.operators.skew import adaptive_lookup, anti_join_aggregated
from feedlake.session import write_down
from feedlake.sources.remote import RemoteCall, call_per_row
from feedlake.sources.table import Table

# Forcing a call to this function makes the model return JSON with a known schema.
SUMMARY_FUNCTION = {
    "name": FUNCTION_NAME,
    "description": "Hand in the summary that was asked for.",
    "parameters": {
        "type": "object",
        "properties": {SUMMARY_FIELD: {"type": "string"}},
        "required": [SUMMARY_FIELD],
    },
}

# Every stage sets a word limit: short chunk summaries keep the number of reduce calls low.
NEWSROOM_INSTRUCTIONS = Instructions(
    article="Summarize this local news article or forum post in 250-300 words:",
    map="Note the main points of this part of a longer article in at most 60 words:",
    reduce="Merge these notes on one article into a single summary of 250-300 words:",
)


@dataclass(frozen=True)
class HttpPost:
    """A `RemoteCall` that POSTs a JSON payload.

    The API key is read from the executor environment, so it never appears in query plans or logs.
    """

    endpoint: str
    key_variable: str = "CHAT_API_KEY"
    timeout_seconds: float = 120.0

    def __call__(self, payload: str) -> tuple[int, str]:
        headers = {
            "Authorization": f"Bearer {os.environ[self.key_variable].strip()}",
            "Content-Type": "application/json",
        }
        response = requests.post(
            self.endpoint,
            data=payload.encode(),
            headers=headers,
            timeout=self.timeout_seconds,
        )
        return response.status_code, response.content.decode("utf-8", "replace")


@dataclass(frozen=True)
class ChatModel:
    """Client that calls model `name` via `post`, with up to `tasks * threads` concurrent calls."""

    name: str
    post: RemoteCall
    temperature: float = 0.5
    tasks: int | None = None
    threads: int = 4

    def ask(self, prompts_df: DataFrame) -> DataFrame:
        """Send each `prompt` once; add `reply_id`, `received_at`, `status`, `body` and `error`."""
        replies_df = call_per_row(
            prompts_df, "prompt", self._send, self.tasks, self.threads
        )
        return replies_df.withColumn(
            "reply_id", xxhash64("prompt", "received_at")
        ).drop("prompt")

    def _send(self, prompt: str) -> tuple[int, str]:
        request = {
            "model": self.name,
            "temperature": self.temperature,
            "messages": [{"role": "user", "content": prompt}],
            "functions": [SUMMARY_FUNCTION],
            "function_call": {"name": FUNCTION_NAME},
        }
        return self.post(json.dumps(request))


def reply_log(spark: SparkSession, path: str) -> Table:
    """Return the table that logs every reply with its request hash and, if valid, its summary."""
    schema = (
        "request binary, reply_id bigint, received_at timestamp, status int, body string,"
        " error string, summary string"
    )
    return Table(spark, path, schema)


@dataclass(frozen=True)
class HostedSummarizer:
    """A `Summarizer` that calls a chat model and caches replies to avoid paying for them twice.

    Replies are written to `log` before use. A prompt that already has a valid reply there, from
    a duplicate article or an interrupted run, is not resent. Other prompts are sent up to
    `attempts` times with linear backoff. Replies are committed in batches of `prompts_per_load`,
    so an interruption loses at most one batch.
    """

    model: ChatModel
    log: Table
    instructions: Instructions = NEWSROOM_INSTRUCTIONS
    attempts: int = 3
    pause_seconds: float = 5.0
    prompts_per_load: int = 5_000

    def __call__(self, texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        request_hash = when(
            isnotnull("prompt"), fingerprint(lit(self.model.name), "prompt")
        )
        requests_df = write_down(
            texts_df.withColumn("prompt", self.instructions.prompt())
            .withColumn("request", request_hash)
            .drop("stage", "text")
        )
        prompts_df = (
            requests_df.select("request", "prompt").dropna().dropDuplicates(["request"])
        )
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * attempt)
            pending_df = anti_join_aggregated(
                prompts_df, self._valid_replies(), ["request"]
            )
            if all(
                [
                    self._ask(batch_df)
                    for batch_df in iter_batches(pending_df, self.prompts_per_load)
                ]
            ):
                break
        earliest_summary = min_by("summary", struct("received_at", "reply_id")).alias(
            "summary"
        )
        summaries_df = self._valid_replies().groupBy("request").agg(earliest_summary)
        return adaptive_lookup(
            requests_df.drop("prompt"), summaries_df, ["request"], keys
        ).drop("request")

    def _valid_replies(self) -> DataFrame:
        return self.log.read().dropna(subset=["summary"])

    def _ask(self, prompts_df: DataFrame) -> bool:
        """Send the prompts, log the replies and return whether all replies were valid."""
        load_name = uuid.uuid4().hex
        summary = extract_summary(col("status"), "body")
        self.log.append(
            self.model.ask(prompts_df).withColumn("summary", summary), load_name
        )
        return self.log.read_loads(load_name).filter("summary IS NULL").isEmpty()
