"""API response sources for the collector: a recording or the live API.

Both return a log with one ``(response_id, url, status, body, next_url)`` row per request. The log includes
failed requests and their retries, and the first response with status 200 is used as the page.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from forgelens.sources.archive import RECORDED_API_URL, RESPONSES_SCHEMA, read_dataset
from forgelens.sources.rest import RestClient, make_page_fetcher
from forgelens.sources.store import Store, Table

log = logging.getLogger(__name__)

RESPONSE_LOG = Table("responses", RESPONSES_SCHEMA, key=("response_id",))


class PageSource(Protocol):
    """Interface for providing API responses to the collector."""

    api_url: str

    def responses(self, urls: DataFrame, follow: bool) -> DataFrame:
        """Return a response log covering every ``url``, following pagination links if ``follow`` is set."""


@dataclass(frozen=True)
class RecordedPages:
    """Page source that replays recorded responses, including retries."""

    api_url: str
    recording: DataFrame

    @classmethod
    def of_archive(cls, spark: SparkSession, data_dir: str) -> RecordedPages:
        """Load the recorded responses from an archive."""
        return cls(RECORDED_API_URL, read_dataset(spark, data_dir, "api_pages"))

    def responses(self, urls: DataFrame, follow: bool) -> DataFrame:
        """Return the full recording; the collector filters it to the requested pages."""
        return self.recording


@dataclass(frozen=True)
class LivePages:
    """Page source that calls the live API from ``workers`` tasks sharing the client's hourly rate limit.

    Responses are appended to the journal in passes of at most ``pages_per_pass`` pages per worker, until
    no pages are pending. Resuming an interrupted collection with the same journal fetches only the missing
    pages, so use a new journal for each new collection. A journal can later be replayed as a recording.
    """

    client: RestClient
    journal: Store
    workers: int = 4
    pages_per_pass: int = 1000

    @property
    def api_url(self) -> str:
        """The base URL of the API."""
        return self.client.api_url

    def started_at(self, now: datetime) -> datetime:
        """Return the start time, saving ``now`` on first use so that a resumed collection requests the same window."""
        if self.journal.note("started_at") is None:
            with self.journal.transaction() as txn:
                txn.set_note("started_at", now.isoformat())
        return datetime.fromisoformat(self.journal.note("started_at"))

    def responses(self, urls: DataFrame, follow: bool) -> DataFrame:
        """Fetch the pages missing from the journal and return the full response log."""
        first_id = self.journal.note("next_response_id", 0)
        while self._fetch(self._outstanding(urls, follow, first_id), follow):
            pass
        return self.journal.read(RESPONSE_LOG)

    def _outstanding(self, urls: DataFrame, follow: bool, first_id: int) -> DataFrame:
        """Return the required URLs with no successful response, excluding those that already failed in this run."""
        responses = self.journal.read(RESPONSE_LOG)
        is_success = col("status") == 200
        required_urls = urls.select("url")
        if follow:
            required_urls = required_urls.union(
                responses.filter(is_success).select("next_url").dropna()
            )
        processed_urls = responses.filter(
            is_success | (col("response_id") >= first_id)
        ).select("url")
        return required_urls.distinct().join(processed_urls, "url", "left_anti")

    def _fetch(self, urls: DataFrame, follow: bool) -> int:
        with self.journal.transaction() as txn:
            first_id = txn.note("next_response_id", 0)
            fetch_pages = make_page_fetcher(
                self.client, self.workers, self.pages_per_pass, follow, first_id
            )
            # Hash the URL, or Spark would reuse the preceding join's partitioning and then change the partition count.
            partitioned_urls = urls.repartition(
                self.workers, xxhash64("url")
            ).sortWithinPartitions("url")
            responses = partitioned_urls.mapInArrow(fetch_pages, RESPONSES_SCHEMA)
            write_result = txn.append(
                RESPONSE_LOG, responses, last_id=F.max("response_id")
            )
            if write_result.rows:
                txn.set_note("next_response_id", write_result.measures["last_id"] + 1)
        log.info("made %d requests", write_result.rows)
        return write_result.rows
