"""HTTP clients for downloading feeds and pages."""

import re
import time
from collections.abc import Callable
from dataclasses import dataclass, field

import requests
from pyspark.sql import DataFrame

from feedlake.functions.charsets import marked_encoding
from feedlake.sources.remote import RemoteCall, call_per_row

Downloader = Callable[[DataFrame], DataFrame]
"""Adds `received_at`, `status`, `body` and `error` per `url`. A failed URL never fails the job."""

_DECLARED_CHARSET_RE = re.compile(
    rb"""(?:charset|encoding)\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE
)


def decode_body(content: bytes, content_type: str) -> str:
    """Decode a body using its BOM, header charset or document charset, falling back to UTF-8."""
    if bom_encoding := marked_encoding(content):
        return content.decode(bom_encoding, "replace")
    charset_match = _DECLARED_CHARSET_RE.search(
        content_type.encode() + b" " + content[:1024]
    )
    try:
        return content.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except LookupError:
        return content.decode("utf-8", "replace")


@dataclass(frozen=True)
class HttpGet:
    """A `RemoteCall` that GETs a URL, following redirects and timing out on slow downloads.

    Response size is unlimited unless `max_bytes` is set.
    """

    timeout_seconds: float = 30.0
    max_bytes: int | None = None
    user_agent: str = "feedlake"

    def __call__(self, url: str) -> tuple[int, str]:
        deadline = time.monotonic() + self.timeout_seconds
        headers = {"User-Agent": self.user_agent}
        with requests.get(
            url, headers=headers, timeout=self.timeout_seconds, stream=True
        ) as response:
            content = bytearray()
            for chunk in response.iter_content(2**14):
                content += chunk
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"not finished after {self.timeout_seconds} seconds"
                    )
                if self.max_bytes is not None and len(content) > self.max_bytes:
                    raise ValueError(f"larger than {self.max_bytes} bytes")
            content_type = response.headers.get("Content-Type", "")
            return response.status_code, decode_body(bytes(content), content_type)


@dataclass(frozen=True)
class WebClient:
    """A `Downloader` with at most `tasks * threads` concurrent requests.

    Rows are hash-partitioned by URL rather than by host, so one large site does not cause skew.
    """

    get: RemoteCall = field(default_factory=HttpGet)
    tasks: int | None = None
    threads: int = 8

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        return call_per_row(urls_df, "url", self.get, self.tasks, self.threads)
