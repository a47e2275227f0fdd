"""Column expressions for repository names, label names and daily file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    lit,
    regexp_replace,
    size,
    substring_index,
    translate,
    when,
)

from forgelens.functions.times import leading_date

DAILY_FILE_PATTERN = r"^\d{4}/\d\d/\d\d/data\.json\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def is_slug(name: Column) -> Column:
    """Check whether a name has the form ``owner/name`` and contains no whitespace."""
    return name.rlike(r"(?U)^[^/\s]+/[^/\s]+\z")


def owner_of(repo: Column) -> Column:
    """Extract the owner, which is the part of a repository name before the first slash."""
    return substring_index(repo, "/", 1)


def batch_date(path: Column) -> Column:
    """Parse the date from a ``YYYY/MM/DD/data.json`` path. Return null for other paths and invalid dates."""
    return when(path.rlike(DAILY_FILE_PATTERN), leading_date(translate(path, "/", "-")))


def distinct_names(names: Column) -> Column:
    """Return the distinct non-null elements of an array, or an empty array if the input is null."""
    null_string = lit(None).cast("string")
    return array_except(coalesce(names, array(null_string)), array(null_string))


def pad_empty_labels(names: Column) -> Column:
    """Replace a null or empty label array with ``[null]`` so that exploding it keeps the issue's row."""
    return when(size(names) > 0, names).otherwise(array(lit(None).cast("string")))
