"""Declarative field mappings from raw JSON documents to warehouse table rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from forgelens.functions.documents import (
    parse_members,
    protect_numbers,
    restore_numbers,
    build_string_schema,
    to_bigint,
    to_boolean,
)
from forgelens.functions.names import pad_empty_labels
from forgelens.functions.times import leading_timestamp
from forgelens.sources.store import Table
from forgelens.warehouse.tables import COMMITS, ISSUES, USERS


@dataclass(frozen=True)
class Field:
    """A column that is read as a string from a dotted ``path`` (the column name by default), then cast.

    A cast returns null for invalid input. A path that ends in ``[]`` must hold an array.
    """

    column: str
    cast: Callable[[Column], Column] | None = None
    path: str | None = None

    @property
    def source(self) -> str:
        """The path of the value in the source document."""
        return self.path or self.column

    def value(self, raw: Column) -> Column:
        """Apply the field's cast, if any, to the raw value."""
        return self.cast(raw) if self.cast else raw

    def problem(self, raw: Column, required: bool) -> Column:
        """Return the validation error (``missing`` or ``bad_value``), or null if the raw value is valid."""
        missing = when(lit(required) & raw.isNull(), "missing")
        return (
            missing.when(raw.isNotNull() & self.cast(raw).isNull(), "bad_value")
            if self.cast
            else missing
        )


@dataclass(frozen=True)
class Transform:
    """A mapping from a document to candidate rows for a table.

    A document produces one row, or one per object named in ``embedded``, with earlier objects taking
    precedence. Embedded objects are optional, so one without a key is skipped rather than rejected.
    """

    table: Table
    fields: Sequence[Field]
    embedded: Sequence[str] = ()

    @property
    def paths(self) -> list[str]:
        """All JSON paths that must be parsed."""
        return [
            prefix + field.source for prefix in self._roots() for field in self.fields
        ]

    def offers(self) -> Column:
        """Return an array of candidates per parsed document, each a ``row`` and its rejection ``reason``, if any.

        A missing key takes precedence over a cast failure.
        """
        return array(*map(self._offer, self._roots()))

    def _roots(self) -> list[str]:
        return [f"{name}." for name in self.embedded] or [""]

    def _offer(self, prefix: str) -> Column:
        values = []
        missing = []
        invalid = []
        include = col("doc").isNotNull()
        for field in self.fields:
            path = prefix + field.source.removesuffix("[]")
            raw = col(f"doc.{path}")
            values.append(field.value(raw).alias(field.column))
            if field.column in self.table.key:
                missing.append(when(raw.isNull(), f"{path}: missing"))
                include &= raw.isNotNull() | lit(not self.embedded)
            if field.source.endswith("[]"):
                invalid.append(when(col("misfit") & raw.isNull(), f"{path}: bad_value"))
            elif field.cast:
                invalid.append(
                    concat(lit(f"{path}: "), field.problem(raw, required=False))
                )
        return when(
            include,
            struct(
                struct(*values).alias("row"),
                coalesce(*missing, *invalid).alias("reason"),
            ),
        )


def _label_names(labels: Column) -> Column:
    names = F.transform(
        labels,
        lambda label: from_json(protect_numbers(label), build_string_schema(["name"]))[
            "name"
        ],
    )
    return pad_empty_labels(F.transform(names, restore_numbers))


LOAD_COMMITS = Transform(
    COMMITS,
    [
        Field("sha"),
        Field("node_id"),
        Field("author_id", path="author.id"),
        Field("created_at", leading_timestamp, path="commit.author.date"),
        Field("repo"),
        Field("committer_id", path="committer.id"),
    ],
)

LOAD_USERS = Transform(
    USERS,
    [
        *map(
            Field,
            ["login", "id", "node_id", "avatar_url", "url", "type", "user_view_type"],
        ),
        Field("site_admin", to_boolean),
    ],
    embedded=["author", "committer"],
)

LOAD_ISSUES = Transform(
    ISSUES,
    [
        *map(Field, ["url", "repository_url", "id", "node_id"]),
        Field("number", to_bigint),
        Field("title"),
        Field("labels", _label_names, path="labels[]"),
        Field("state"),
        Field("locked", to_boolean),
        Field("comments", to_bigint),
        Field("created_at", leading_timestamp),
        Field("updated_at", leading_timestamp),
        Field("closed_at", leading_timestamp),
        Field("author_association"),
        Field("repo"),
    ],
)

TRANSFORMS = {
    transform.table.name: transform
    for transform in (LOAD_COMMITS, LOAD_USERS, LOAD_ISSUES)
}


def find_cast_failures(lines: DataFrame, transform: Transform) -> DataFrame:
    """Return one row per unparseable line and per top-level value that would cause a load to reject its line."""

    def build_failure(field: str, error: Column, raw_value: Column) -> Column:
        return struct(
            lit(field).alias("field"),
            error.alias("problem"),
            raw_value.alias("raw_value"),
        )

    doc = col("doc")
    field_checks = [
        build_failure(
            field.column, field.problem(doc[field.column], is_key), doc[field.column]
        )
        for field in transform.fields
        if field.path is None
        and ((is_key := field.column in transform.table.key) or field.cast)
    ]
    parse_failure = build_failure(
        "document", lit("unreadable"), lit(None).cast("string")
    )
    failures = when(doc.isNull(), array(parse_failure)).otherwise(array(*field_checks))
    parsed = parse_members(lines.filter(isnotnull("data")))
    return parsed.select("line_id", "path", inline(failures)).filter(
        isnotnull("problem")
    )
