"""The archive: a directory with one Parquet dataset, ``<name>.parquet``, per type of collected data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from forgelens.functions.times import DateRange, TimeWindow

# Defaults for the named queries: the archive's activity date range, and the API URL and time window
# of its recorded responses.
ACTIVITY_RANGE = DateRange(date(2023, 7, 1), date(2024, 6, 30))
RECORDED_API_URL = "https://api.forge.example"
RECORDED_WINDOW = TimeWindow(datetime(2024, 4, 1), datetime(2024, 6, 30))

_PERSON_TYPE = "struct<name: string, email: string, date: timestamp_ntz>"
_ACCOUNT_TYPE = """struct<login: string, id: bigint, node_id: string, avatar_url: string, url: string,
    type: string, user_view_type: string, site_admin: boolean>"""

LINES_SCHEMA = "line_id bigint, path string, data string"
RESPONSES_SCHEMA = (
    "response_id bigint, url string, status int, body string, next_url string"
)

SCHEMAS = {
    # Typed documents, one row per delivery.
    "commit_docs": f"""sha string, node_id string, repo string,
        commit struct<author: {_PERSON_TYPE}, committer: {_PERSON_TYPE}, message: string>,
        author {_ACCOUNT_TYPE}, committer {_ACCOUNT_TYPE}, parents array<struct<sha: string>>,
        fetched_at timestamp_ntz""",
    "issue_docs": """id bigint, url string, repository_url string, node_id string, number bigint,
        title string, labels array<struct<name: string>>, state string, locked boolean, comments bigint,
        created_at timestamp_ntz, updated_at timestamp_ntz, closed_at timestamp_ntz,
        author_association string, repo string, fetched_at timestamp_ntz""",
    "repo_docs": """id bigint, name string, full_name string, private boolean,
        owner struct<login: string, id: bigint>, description string, fork boolean, language string,
        stargazers_count bigint, created_at timestamp_ntz, fetched_at timestamp_ntz""",
    # Raw feeds, one row per line of a file. A null line is a placeholder indicating that the file exists.
    "commit_lines": LINES_SCHEMA,
    "issue_lines": LINES_SCHEMA,
    "repo_lines": LINES_SCHEMA,
    # The collector's input repository list and the API responses it received.
    "repo_list": "line_id bigint, line string",
    "api_pages": RESPONSES_SCHEMA,
    # Paths of the files modified in a single changeset.
    "changed_files": "path string",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset in the archive."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from the archive with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
