"""Test the live source against an in-process mock HTTP transport, using a fake token and no network connections."""

import json
import sys
import time
from datetime import datetime
from functools import partial
from io import BytesIO
from pathlib import Path

import pytest
import requests
from pyspark import cloudpickle
from pyspark.errors import PythonException

from forgelens.collection.collector import (
    OUTCOMES,
    CollectionReport,
    collect,
    collect_all,
)
from forgelens.collection.endpoints import COMMIT_FEED
from forgelens.functions.times import TimeWindow
from forgelens.operators.frames import create_small_df
from forgelens.sources.feeds import read_landed
from forgelens.sources.pages import RESPONSE_LOG, LivePages
from forgelens.sources.rest import (
    NO_RESPONSE_STATUS,
    RateLimitedConnection,
    RestClient,
    environment_token,
)
from forgelens.sources.store import Store
from tests.support import tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])

API = "https://host.example"
WINDOW = TimeWindow(datetime(2024, 4, 1), datetime(2024, 4, 4, 12, 30))
FIRST_PAGE_URL = f"{API}/repos/acme/api/commits?since=2024-04-01&until=2024-04-04T12:30:00Z&per_page=100"


class ScriptedHost(requests.adapters.BaseAdapter):
    """Mock transport that returns each URL's scripted responses in order and logs every request to a file."""

    def __init__(self, script, request_log):
        super().__init__()
        self.script = {url: list(responses) for url, responses in script.items()}
        self.request_log = request_log

    def send(self, request, **_):
        assert request.headers["Authorization"] == "Bearer made-up"
        with open(self.request_log, "a") as log:
            log.write(request.url + "\n")
        responses = self.script.get(request.url, [(404, None, {})])
        status, body, headers = responses.pop(0) if len(responses) > 1 else responses[0]
        if status is None:
            raise requests.ConnectionError
        response = requests.Response()
        response.status_code, response.raw = status, BytesIO(
            json.dumps(body, ensure_ascii=False).encode()
        )
        response.headers.update(headers)
        return response

    def close(self):
        self.script.clear()


def make_page_response(shas, next_url=None):
    return (
        200,
        [{"sha": sha} for sha in shas],
        {"Link": f'<{next_url}>; rel="next"'} if next_url else {},
    )


def make_client(script, request_log: Path, sleep=lambda seconds: None, **settings):
    transport = partial(ScriptedHost, script, str(request_log))
    return RestClient(
        API, lambda: "made-up", transport=transport, sleep=sleep, **settings
    )


def test_requests_are_throttled_and_respect_rate_limit_headers(tmp_path):
    rate_limit_headers = {
        "X-RateLimit-Remaining": "0",
        "X-RateLimit-Reset": str(int(time.time()) + 600),
    }
    responses = [
        (None, None, {}),
        (429, None, {"Retry-After": "90"}),
        (403, None, rate_limit_headers),
        make_page_response("a"),
    ]
    delays = []
    client = make_client(
        {FIRST_PAGE_URL: responses},
        tmp_path / "log",
        delays.append,
        requests_per_hour=3600,
    )
    connection = RateLimitedConnection(client, client.session(), workers=3)
    assert [response["status"] for response in connection.attempts(FIRST_PAGE_URL)] == [
        NO_RESPONSE_STATUS,
        429,
        403,
        200,
    ]
    assert [response["status"] for response in connection.attempts(f"{API}/gone")] == [
        404
    ]
    assert delays == [0, 3, 90, pytest.approx(600, abs=5), 3]


def test_token_is_not_sent_to_other_hosts(tmp_path):
    client = make_client({}, tmp_path / "log")
    (response,) = RateLimitedConnection(client, client.session(), workers=1).attempts(
        f"{API}.elsewhere.example/page"
    )
    assert response["status"] == NO_RESPONSE_STATUS and not (tmp_path / "log").exists()


def test_missing_token_error_includes_env_var_name(monkeypatch):
    monkeypatch.delenv("MADE_UP_TOKEN", raising=False)
    with pytest.raises(PermissionError, match="MADE_UP_TOKEN"):
        environment_token("MADE_UP_TOKEN")


def test_resumed_collection_fetches_only_missing_pages(spark, store, tmp_path):
    repos_df = create_small_df(
        spark, [(" acme/api",), ("acme/api",), ("no slug",)], "line string"
    )
    journal = Store(spark, str(tmp_path / "journal"))
    script = {
        FIRST_PAGE_URL: [(502, None, {}), make_page_response("aé", f"{API}/2")],
        f"{API}/2": [make_page_response("cd", f"{API}/3")],
    }

    def run_collection(third_page, log_name):
        client = make_client({**script, f"{API}/3": [third_page]}, tmp_path / log_name)
        return collect(
            COMMIT_FEED,
            repos_df,
            WINDOW,
            LivePages(client, journal, workers=2, pages_per_pass=2),
            store,
        )

    with pytest.raises(PythonException, match="refused the token"):
        run_collection((401, None, {}), "first")
    assert store.table_names() == []

    assert run_collection(make_page_response("e"), "second") == CollectionReport(
        failed_repositories=0, malformed_lines=1, failed_attempts=1
    )
    assert (tmp_path / "second").read_text().split() == [f"{API}/3"]
    landed_records = [
        json.loads(data) for (data,) in tuples(read_landed(spark, store.root), "data")
    ]
    assert landed_records == [{"sha": sha, "repo": "acme/api"} for sha in "acdeé"]
    assert [
        status
        for _, status in tuples(journal.read(RESPONSE_LOG), "response_id", "status")
    ] == [502, 200, 200, 200]


def test_pagination_loops_and_persistent_failures_terminate_and_are_reported(
    spark, store, tmp_path
):
    script = {
        FIRST_PAGE_URL: [make_page_response("a", f"{API}/2")],
        f"{API}/2": [make_page_response("b", FIRST_PAGE_URL)],
        FIRST_PAGE_URL.replace("acme/api", "acme/web"): [(403, None, {})],
        f"{API}/repos/acme/api": [
            (200, {"id": 1}, {"Link": f'<{API}/unwanted>; rel="next"'})
        ],
    }
    source = LivePages(
        make_client(script, tmp_path / "log"), store, workers=2, pages_per_pass=1
    )
    repos_df = create_small_df(spark, [("acme/api",), ("acme/web",)], "line string")
    summary_df = collect_all(repos_df, WINDOW, source, str(tmp_path / "raw"))
    assert tuples(summary_df) == [
        ("commits", 0, 2, 0, 5),
        ("issues", 0, 2, 0, 2),
        ("repositories", 1, 1, 0, 1),
    ]
    outcomes_df = Store(spark, str(tmp_path / "raw/commits")).read(OUTCOMES)
    assert tuples(outcomes_df, "repo", "outcome") == [
        ("acme/api", "loop"),
        ("acme/web", "missing"),
    ]
    assert "unwanted" not in (tmp_path / "log").read_text()


def test_resumed_collection_preserves_time_window(store, tmp_path):
    source = LivePages(make_client({}, tmp_path / "log"), store)
    assert (
        source.started_at(WINDOW.start) == source.started_at(WINDOW.end) == WINDOW.start
    )
