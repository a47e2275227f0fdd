"""Strict parsing and basic manipulation of JSON strings.

Leaf fields are always parsed as strings and cast afterwards, so ``7`` and ``"7"`` are equivalent and
cast failures can be reported instead of silently becoming null.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    left,
    length,
    lit,
    map_filter,
    octet_length,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    translate,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

KEEP_NULLS = {"ignoreNullFields": "false"}

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxStringLen": str(2**31 - 1),
}

ANY_OBJECT = StructType()
ALL_MEMBERS = MapType(StringType(), StringType())

# The parser normalizes numbers such as 1.50, 1e3 and -0, and rounds long ones, so encode them as marked strings.
_LOSSY_NUMBER = r"(?:-?\d++[.eE]|-0|-?\d{19})"
_MAYBE_LOSSY_NUMBER = rf"[:,\[]\s*+{_LOSSY_NUMBER}"
# Group 1 captures the text up to the next lossy number outside a string literal; group 2 captures the number.
_NEXT_LOSSY_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LOSSY_NUMBER})-?\d++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
_NUMBER_MARKER = f"number-{uuid.uuid4().hex}:"


def build_string_schema(paths: Iterable[str]) -> StructType:
    """Build a schema that reads the dotted paths as strings. A path ending in ``[]`` is an array of strings."""
    child_paths: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        child_paths.setdefault(name, []).extend([subpath] if subpath else [])

    def build_field(name: str) -> StructField:
        if name.endswith("[]"):
            return StructField(name.removesuffix("[]"), ArrayType(StringType()))
        return StructField(
            name,
            (
                build_string_schema(child_paths[name])
                if child_paths[name]
                else StringType()
            ),
        )

    return StructType([build_field(name) for name in child_paths])


def parse_documents(
    df: DataFrame, schema: StructType | MapType = ANY_OBJECT, verbatim: bool = False
) -> DataFrame:
    """Parse the ``data`` column once into ``doc``, which is null unless the input is a single JSON object.

    A field whose JSON type does not match the schema, such as a string in place of an object, becomes null and
    the row is flagged in the added ``misfit`` column. With ``verbatim``, numbers keep their original formatting.
    """
    text = protect_numbers(col("data")) if verbatim else col("data")
    df = df.withColumn("_text", text)
    # Wrapping the parse in explode() stops the optimizer from duplicating it in every downstream filter.
    parsed_df = df.withColumn("_parsed", explode(array(_parse(col("_text"), schema))))
    has_parse_error = col("_parsed.error").isNotNull()
    is_valid = when(has_parse_error, is_json_object(col("data"))).otherwise(
        _is_single_value(col("_parsed"))
    )
    doc = when(is_valid, get("_parsed.values", 0))
    if verbatim:
        has_markers = octet_length("_text") != octet_length("data")
        doc = when(
            has_markers,
            transform(array(doc), lambda value: _restore_nested_numbers(value, schema))[
                0
            ],
        ).otherwise(doc)
    return parsed_df.withColumns({"doc": doc, "misfit": has_parse_error}).drop(
        "_parsed", "_text"
    )


def parse_members(df: DataFrame) -> DataFrame:
    """Like `parse_documents`, but ``doc`` maps each top-level key to its value. Nested values are JSON strings."""
    return parse_documents(df, ALL_MEMBERS, verbatim=True).drop("misfit")


def protect_numbers(text: Column) -> Column:
    """Encode JSON numbers that parsing would alter as marked strings. `restore_numbers` reverses this."""
    encoded = regexp_replace(text, _NEXT_LOSSY_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    return when(text.rlike(_MAYBE_LOSSY_NUMBER), encoded).otherwise(text)


def restore_numbers(text: Column) -> Column:
    """Restore the numbers encoded by `protect_numbers` in a JSON string or a single extracted value."""
    decoded = regexp_replace(text, rf'"?{_NUMBER_MARKER}([^"]++)"?', "$1")
    return when(text.contains(_NUMBER_MARKER), decoded).otherwise(text)


def is_json_object(text: Column) -> Column:
    """Check whether the string is exactly one JSON object."""
    return to_json(_parse(text, ANY_OBJECT), KEEP_NULLS).eqNullSafe(
        '{"values":[{},null],"error":null}'
    )


def count_objects(text: Column) -> Column:
    """Return the length of a JSON array of objects, or null for any other input."""

    def get_size_if_valid(parsed: Column) -> Column:
        elements = get(parsed["values"], 0)
        is_valid = (
            parsed["error"].isNull()
            & _is_single_value(parsed)
            & forall(elements, isnotnull)
        )
        return when(is_valid, size(elements))

    return transform(array(_parse(text, ArrayType(ANY_OBJECT))), get_size_if_valid)[0]


def split_json_array(text: Column) -> Column:
    """Split a JSON array of objects into an array of single-line JSON strings."""
    return from_json(text, ArrayType(StringType()), STRICT_JSON)


def remove_line_breaks(text: Column) -> Column:
    """Remove line breaks from valid JSON, where they can only occur between tokens."""
    return translate(text, "\r\n", "")


def set_members(document: Column, **members: Column) -> Column:
    """Add or replace the given top-level members in a compact JSON object, preserving all others."""
    may_contain_keys = array_max(
        array(*(document.contains(f'"{name}"') for name in members))
    )
    other_members = map_filter(
        try_parse_json(document).cast("map<string, variant>"),
        lambda key, _: ~key.isin(*members),
    )
    # An object with duplicate keys cannot be parsed as a variant. Its old members stay and the last value wins.
    base_json = coalesce(when(may_contain_keys, to_json(other_members)), document)
    new_members_json = substr(
        to_json(struct(*(v.alias(k) for k, v in members.items())), KEEP_NULLS), lit(2)
    )
    return concat(
        left(base_json, length(base_json) - 1),
        when(base_json == "{}", "").otherwise(","),
        new_members_json,
    )


def to_bigint(text: Column) -> Column:
    """Cast an optionally signed digit string to bigint. Return null on overflow or for any other input."""
    return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))


def to_boolean(text: Column) -> Column:
    """Cast exactly ``true`` or ``false`` to boolean. Return null for any other input."""
    return when(text.isin("true", "false"), text == "true")


def register_sql_functions(spark: SparkSession) -> None:
    """Register the strict parser in SQL as ``json_documents(line)``, returning an array of at most one map."""
    options = ", ".join(f"'{name}', '{value}'" for name, value in STRICT_JSON.items())
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION json_documents(line STRING) RETURNS ARRAY<MAP<STRING, STRING>>
        RETURN transform(
            filter(
                array(from_json('{{"values":[' || line || ',null]}}',
                                'values array<map<string, string>>, error string', map({options}))),
                parsed -> parsed.error IS NULL AND size(parsed.values) = 2
                          AND get(parsed.values, 0) IS NOT NULL AND get(parsed.values, 1) IS NULL),
            parsed -> parsed.values[0])""")


def _parse(text: Column, schema: DataType) -> Column:
    """Parse text as the first of two array elements, since `from_json` alone ignores trailing content."""
    envelope_schema = StructType(
        [StructField("values", ArrayType(schema)), StructField("error", StringType())]
    )
    return from_json(
        concat(lit('{"values":['), text, lit(",null]}")), envelope_schema, STRICT_JSON
    )


def _is_single_value(parsed: Column) -> Column:
    return (size(parsed["values"]) == 2) & get(parsed["values"], 1).isNull()


def _restore_nested_numbers(value: Column, schema: DataType) -> Column:
    """Recursively apply `restore_numbers` to every string in a parsed value."""
    if isinstance(schema, StructType):
        fields = (
            _restore_nested_numbers(value[field.name], field.dataType).alias(field.name)
            for field in schema
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(schema, MapType):
        return transform_values(
            value, lambda _, member: _restore_nested_numbers(member, schema.valueType)
        )
    if isinstance(schema, ArrayType):
        return transform(
            value, lambda element: _restore_nested_numbers(element, schema.elementType)
        )
    return restore_numbers(value)
