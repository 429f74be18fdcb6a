"""Fetch web pages from within Spark tasks."""

import sys
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from string import punctuation
from urllib import request
from urllib.parse import quote, unquote, urljoin, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from swingwatch.functions.responses import MAX_REDIRECTS, REDIRECT_STATUSES
from swingwatch.sources.schemas import RESPONSES_TABLE, SCHEMAS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The stride between request IDs, which reserves an ID for each possible redirect.
IDS_PER_REQUEST = MAX_REDIRECTS + 1

TOO_MANY_REQUESTS = 429
FIRST_SERVER_ERROR = 500


def web_opener() -> request.OpenerDirector:
    """Build an HTTP(S)-only opener that returns error and redirect responses without handling them."""
    opener = request.OpenerDirector()
    for handler in (
        request.ProxyHandler,
        request.HTTPHandler,
        request.HTTPSHandler,
        request.UnknownHandler,
    ):
        opener.add_handler(handler())
    return opener


class RateLimitedOpener:
    """A thread-safe opener that enforces a minimum interval between requests to the same host."""

    def __init__(self, opener: request.OpenerDirector, seconds: float):
        self._opener, self._seconds = opener, seconds
        self._next_turns: dict[str | None, float] = {}
        self._lock = threading.Lock()

    def open(self, address: str, timeout: float):
        """Block until the host's rate limit allows a request, then open the URL."""
        host = urlsplit(address).hostname
        with self._lock:
            now = time.monotonic()
            scheduled_at = max(now, self._next_turns.get(host, now))
            self._next_turns[host] = scheduled_at + self._seconds
        time.sleep(scheduled_at - now)
        return self._opener.open(address, timeout=timeout)


@dataclass(frozen=True)
class HttpFetcher:
    """Execute a DataFrame of HTTP requests and return response log rows.

    Each request has a ``response_id``, the ``url`` to log it under and the ``address`` to fetch.
    Concurrency is capped at ``tasks * connections`` requests, regardless of cluster size.
    ``host_rate`` is the per-host rate limit in requests per second, split evenly across tasks.
    Redirects are followed and logged as separate rows. Failures are logged as rows, never raised.

    Transport errors and 429 or 5xx responses are retried with exponential backoff, up to
    ``attempts`` in total, and only the last is logged. Only HTML response bodies are downloaded.
    """

    tasks: int = 4
    connections: int = 4
    host_rate: float = 50
    timeout_seconds: float = 30
    attempts: int = 3
    pause_seconds: float = 1
    opener: Callable[[], request.OpenerDirector] = web_opener

    def __call__(self, requests: DataFrame) -> DataFrame:
        schema = to_arrow_schema(SCHEMAS[RESPONSES_TABLE])

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            opener = RateLimitedOpener(self.opener(), self.tasks / self.host_rate)
            chunk_size = 16 * self.connections
            with ThreadPoolExecutor(self.connections) as pool:
                for batch in batches:
                    for start in range(0, len(batch), chunk_size):
                        chunk = batch.slice(start, chunk_size).to_pylist()
                        redirect_chains = pool.map(
                            lambda req: self._follow(opener, **req), chunk
                        )
                        rows = [row for chain in redirect_chains for row in chain]
                        yield pa.RecordBatch.from_pylist(rows, schema)

        repartitioned = requests.repartition(self.tasks, "response_id")
        return repartitioned.mapInArrow(fetch, SCHEMAS[RESPONSES_TABLE])

    def _follow(
        self, opener: RateLimitedOpener, response_id: int, url: str, address: str
    ) -> list[dict]:
        rows = []
        for hop in range(IDS_PER_REQUEST):
            result = self._persist(opener, address)
            address = result.pop("location", None)
            redirect_url = address and unquote(address)
            rows.append(
                {
                    "response_id": response_id + hop,
                    "url": url,
                    "redirect_url": redirect_url,
                }
            )
            rows[-1].update(result)
            if not (url := redirect_url):
                break
        return rows

    def _persist(self, opener: RateLimitedOpener, address: str) -> dict:
        result = self._request(opener, address)
        for retry in range(self.attempts - 1):
            status = result.get("status_code", 0)
            is_retryable_status = (
                status == TOO_MANY_REQUESTS or status >= FIRST_SERVER_ERROR
            )
            if not (is_retryable_status or "error" in result):
                break
            time.sleep(self.pause_seconds * 2**retry)
            result = self._request(opener, address)
        return result

    def _request(self, opener: RateLimitedOpener, address: str) -> dict:
        result = {"fetched_at": datetime.now(UTC)}
        try:
            address = quote(address, safe=punctuation)
            with opener.open(address, timeout=self.timeout_seconds) as response:
                headers = response.headers
                result.update(
                    status_code=response.status, content_type=headers["Content-Type"]
                )
                if "html" in headers.get("Content-Type", "").lower():
                    result["body"] = _decode(
                        response.read(), headers.get_content_charset()
                    )
                if response.status in REDIRECT_STATUSES and headers["Location"]:
                    result["location"] = urljoin(address, headers["Location"])
        except (OSError, HTTPException, ValueError) as exc:
            result["error"] = str(exc) or type(exc).__name__
        return result


def _decode(body: bytes, charset: str | None) -> str:
    for encoding in (charset or "utf-8", "utf-8"):
        try:
            return body.decode(encoding)
        except (LookupError, UnicodeDecodeError):
            continue
    return body.decode("windows-1252", errors="replace")
