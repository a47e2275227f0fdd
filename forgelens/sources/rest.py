"""The requests that one task makes to the host: authorized, paced and retried."""

from __future__ import annotations

import os
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import count, islice
from urllib.parse import urlsplit

import pyarrow as pa
import requests
from pyspark import TaskContext, cloudpickle
from requests.adapters import BaseAdapter, HTTPAdapter

# The classes travel with the tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN_ENV_VAR = "FORGE_TOKEN"

# The status logged for a request that got no answer, or that was not sent.
NO_RESPONSE_STATUS = 0

_RETRYABLE_STATUSES = {NO_RESPONSE_STATUS, 403, 408, 429, 500, 502, 503, 504}
_RESPONSES_PER_BATCH = 64
_RESPONSE_LOG_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "url": pa.utf8(),
        "status": pa.int32(),
        "body": pa.utf8(),
        "next_url": pa.utf8(),
    }
)


def environment_token(variable: str = TOKEN_ENV_VAR) -> str:
    """The bearer token in an environment variable of the process that asks."""
    if not os.environ.get(variable):
        raise PermissionError(f"set {variable} in the executors' environment")
    return os.environ[variable]


@dataclass(frozen=True)
class RestClient:
    """How to talk to the host.

    ``token`` is called on the executors, so the token itself is never part of a plan or a log. It is
    sent to the host of ``api_url`` only, whatever a page links to. ``transport`` makes the connections.
    """

    api_url: str
    token: Callable[[], str] = environment_token
    headers: Mapping[str, str] = field(default_factory=dict)
    requests_per_hour: float = 5000
    attempts: int = 5
    timeout_seconds: float = 30
    transport: Callable[[], BaseAdapter] = HTTPAdapter
    sleep: Callable[[float], None] = time.sleep

    def session(self) -> requests.Session:
        """A session that carries the token."""
        session = requests.Session()
        session.mount(self.api_url, self.transport())
        session.headers.update(
            {**self.headers, "Authorization": f"Bearer {self.token()}"}
        )
        return session


class RateLimitedConnection:
    """One task's connection, which keeps to that task's share of the allowance."""

    def __init__(self, client: RestClient, session: requests.Session, workers: int):
        self._client = client
        self._session = session
        self._interval = 3600 * workers / client.requests_per_hour
        self._pause = 0.0

    def attempts(self, url: str) -> Iterator[dict]:
        """Ask for a url until it is answered for good or the attempts are used up, yielding each try."""
        if urlsplit(url)[:2] != urlsplit(self._client.api_url)[:2]:
            yield {
                "url": url,
                "status": NO_RESPONSE_STATUS,
                "body": "not sent: the link leaves the host",
            }
            return
        for attempt in range(self._client.attempts):
            answer = self._ask(url, backoff=2.0**attempt if attempt else 0.0)
            yield answer
            if answer["status"] not in _RETRYABLE_STATUSES:
                return

    def _ask(self, url: str, backoff: float) -> dict:
        self._client.sleep(max(self._pause, backoff))
        self._pause = self._interval
        try:
            response = self._session.get(url, timeout=self._client.timeout_seconds)
        except requests.RequestException as error:
            return {
                "url": url,
                "status": NO_RESPONSE_STATUS,
                "body": type(error).__name__,
            }
        if response.status_code == 401:
            raise PermissionError("the host refused the token")
        self._pause = max(self._interval, _get_retry_delay(response.headers))
        next_url = response.links.get("next", {}).get("url")
        body = response.content.decode(errors="replace")
        return {
            "url": url,
            "status": response.status_code,
            "body": body,
            "next_url": next_url,
        }


def _get_retry_delay(headers: Mapping[str, str]) -> float:
    """Seconds for which the host asks to be left alone."""
    if headers.get("Retry-After", "").isdecimal():
        return float(headers["Retry-After"])
    if (
        headers.get("X-RateLimit-Remaining") == "0"
        and headers.get("X-RateLimit-Reset", "").isdecimal()
    ):
        return float(headers["X-RateLimit-Reset"]) - time.time()
    return 0.0


def make_page_fetcher(
    client: RestClient, workers: int, page_budget: int, follow: bool, first_id: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function from urls to their log. What the budget leaves over waits for a later pass."""

    def answers(
        batches: Iterator[pa.RecordBatch], requester: RateLimitedConnection
    ) -> Iterator[dict]:
        ids = count(first_id + TaskContext.get().partitionId(), workers)
        asked = set()
        for url in (url for batch in batches for url in batch["url"].to_pylist()):
            while url is not None and url not in asked and len(asked) < page_budget:
                asked.add(url)
                for answer in requester.attempts(url):
                    yield {"response_id": next(ids), **answer}
                url = (
                    answer.get("next_url")
                    if follow and answer["status"] == 200
                    else None
                )

    def fetch(batches):
        with client.session() as session:
            log = answers(batches, RateLimitedConnection(client, session, workers))
            while rows := list(islice(log, _RESPONSES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, _RESPONSE_LOG_SCHEMA)

    return fetch
