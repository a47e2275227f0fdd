"""Test data builders and assertion helpers."""

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TIMESTAMP = pa.timestamp("us")
TEXT = pa.string()
LONG = pa.int64()
FLAG = pa.bool_()

_PERSON_STRUCT = pa.struct({"name": TEXT, "email": TEXT, "date": TIMESTAMP})
_ACCOUNT_STRUCT = pa.struct(
    {"login": TEXT, "id": LONG}
    | dict.fromkeys(["node_id", "avatar_url", "url", "type", "user_view_type"], TEXT)
    | {"site_admin": FLAG}
)
_LINE_FIELDS = {"line_id": LONG, "path": TEXT, "data": TEXT}

DATASET_SCHEMAS = {
    "commit_docs": dict.fromkeys(["sha", "node_id", "repo"], TEXT)
    | {
        "commit": pa.struct(
            {"author": _PERSON_STRUCT, "committer": _PERSON_STRUCT, "message": TEXT}
        ),
        "author": _ACCOUNT_STRUCT,
        "committer": _ACCOUNT_STRUCT,
        "parents": pa.list_(pa.struct({"sha": TEXT})),
        "fetched_at": TIMESTAMP,
    },
    "issue_docs": {
        "id": LONG,
        "url": TEXT,
        "repository_url": TEXT,
        "node_id": TEXT,
        "number": LONG,
        "title": TEXT,
    }
    | {
        "labels": pa.list_(pa.struct({"name": TEXT})),
        "state": TEXT,
        "locked": FLAG,
        "comments": LONG,
    }
    | dict.fromkeys(["created_at", "updated_at", "closed_at"], TIMESTAMP)
    | {"author_association": TEXT, "repo": TEXT, "fetched_at": TIMESTAMP},
    "repo_docs": {"id": LONG, "name": TEXT, "full_name": TEXT, "private": FLAG}
    | {
        "owner": pa.struct({"login": TEXT, "id": LONG}),
        "description": TEXT,
        "fork": FLAG,
        "language": TEXT,
    }
    | {"stargazers_count": LONG, "created_at": TIMESTAMP, "fetched_at": TIMESTAMP},
    "commit_lines": _LINE_FIELDS,
    "issue_lines": _LINE_FIELDS,
    "repo_lines": _LINE_FIELDS,
    "repo_list": {"line_id": LONG, "line": TEXT},
    "api_pages": {
        "response_id": LONG,
        "url": TEXT,
        "status": pa.int32(),
        "body": TEXT,
        "next_url": TEXT,
    },
    "changed_files": {"path": TEXT},
}


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def account(account_id: int, login: str | None = None, kind: str = "User") -> dict:
    return {"id": account_id, "login": login or f"user{account_id}", "type": kind}


def commit(
    sha,
    repo="acme/api",
    when="2024-03-01 10:00",
    fetched=None,
    by=None,
    parents=(),
    **fields,
) -> dict:
    person = {"date": parse_timestamp(when)}
    return {
        "sha": sha,
        "repo": repo,
        "commit": {"author": person, "committer": person},
        "author": by,
        "committer": by,
        "parents": [{"sha": parent} for parent in parents],
        "fetched_at": parse_timestamp(fetched or when),
        **fields,
    }


def make_issue(
    number,
    updated,
    state="open",
    fetched=None,
    repo="acme/api",
    created="2024-01-01",
    **fields,
) -> dict:
    return {
        "id": number,
        "number": number,
        "state": state,
        "repo": repo,
        "created_at": parse_timestamp(created),
        "updated_at": parse_timestamp(updated),
        "fetched_at": parse_timestamp(fetched or updated),
        **fields,
    }


def make_arrow_table(dataset: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(DATASET_SCHEMAS[dataset]))


def make_dataframe(spark, dataset: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(dataset, rows))


def write_archive(folder: Path, **datasets: list[dict]) -> str:
    """Write a Parquet archive with the given rows and return its path. Omitted datasets are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in DATASET_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, datasets.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_archive(folder: str, dataset: str) -> list[dict]:
    return pq.read_table(f"{folder}/{dataset}.parquet").to_pylist()


def write_files(folder: Path, files: dict[str, list]) -> str:
    """Write a feed directory and return its path. String lines are written as is; other values are JSON-encoded."""
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        serialized_lines = (
            line if isinstance(line, str) else json.dumps(line) for line in lines
        )
        (folder / path).write_text(
            "".join(f"{text}\n" for text in serialized_lines), encoding="utf-8"
        )
    return str(folder)


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, optionally selecting only the given columns."""
    rows = rows.select(list(columns)) if columns else rows
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    values = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(values, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    return value is not None, repr(value) if isinstance(value, list | dict) else value


def run_sql(archive: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.read_parquet(f"{archive}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted and type(found) is type(wanted)


def assert_matches_sql(
    result_df: DataFrame, archive: str, statement: str, json_column: str | None = None
) -> None:
    """Assert that column names and rows match the DuckDB query result, comparing ``json_column`` as canonical JSON."""
    tables = [result_df.toArrow(), run_sql(archive, statement)]
    assert tables[0].column_names == tables[1].column_names
    if json_column:
        tables = [_with_canonical_json(table, json_column) for table in tables]
    assert_same_rows(*map(tuples, tables))


def _with_canonical_json(table: pa.Table, column_name: str) -> pa.Table:
    canonical_values = [
        json.dumps(json.loads(text), sort_keys=True)
        for text in table[column_name].to_pylist()
    ]
    return table.set_column(
        table.column_names.index(column_name),
        column_name,
        pa.array(canonical_values, TEXT),
    )
