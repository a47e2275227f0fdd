"""Tests for JSON, time and name expressions. All inputs are synthetic, and many are deliberately malformed."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from forgelens.functions import documents, names, times
from forgelens.functions.times import DateRange, TimeWindow
from forgelens.operators.frames import create_small_df
from tests.awkward_archive import NON_OBJECT_LINES
from tests.support import collect_records


def make_lines_df(spark, lines):
    return create_small_df(spark, [(line,) for line in lines], "data string")


def evaluate_column_function(spark, func, lines):
    return {
        row["data"]: row["x"]
        for row in collect_records(
            make_lines_df(spark, lines).withColumn("x", func(F.col("data")))
        )
    }


@pytest.mark.parametrize(
    "shape",
    [
        documents.ANY_OBJECT,
        documents.ALL_MEMBERS,
        documents.build_string_schema(["a.b", "c[]"]),
    ],
)
def test_parse_documents_requires_single_strict_json_object(spark, shape):
    valid = [
        "{}",
        ' {"a": 1}\t',
        '{"a": 1, "a": 2}',
        '{"a": [1], "c": {"d": 1}}',
        '{"error": "x", "values": []}',
    ]
    invalid = [*NON_OBJECT_LINES, None, '{"a": NaN}', '{"a": 1,}', '{"a": 01}']
    invalid += ['{"z": "\t"}', '{"z": "\\x"}', '{"a": {"b": }}']
    parsed_rows = collect_records(
        documents.parse_documents(make_lines_df(spark, valid + invalid), shape)
    )
    assert {row["data"] for row in parsed_rows if row["doc"] is not None} == set(valid)


def test_type_mismatch_does_not_affect_other_fields(spark):
    schema = documents.build_string_schema(["a.b", "c[]", "z"])
    lines = [
        '{"a": [{"b": 1}], "c": {"z": 0}, "z": 7}',
        '{"a": "{\\"b\\": 1}", "c": "[]", "z": "7"}',
    ]
    for row in collect_records(
        documents.parse_documents(make_lines_df(spark, lines), schema)
    ):
        assert (row["doc"], row["misfit"]) == ({"a": None, "c": None, "z": "7"}, True)


@pytest.mark.parametrize(
    "number", ["1.50", "1e3", "-0", "1E400", "0.12345678901234567890123", str(10**30)]
)
def test_parse_members_preserves_numeric_literals(spark, number):
    line = (
        f'{{"text": "a \\" 1.50", "n": {number}, "nested": {{"m": 2}}, "none": null}}'
    )
    (row,) = collect_records(documents.parse_members(make_lines_df(spark, [line])))
    assert dict(row["doc"]) == {
        "text": 'a " 1.50',
        "n": number,
        "nested": '{"m":2}',
        "none": None,
    }


def test_verbatim_parsing_preserves_nested_numeric_literals(spark):
    numbers = ["1.50", "1e3", "-0", "-1E400", "12345678901234567.25"]
    values = [
        template % number
        for number in numbers
        for template in ("%s", "[%s]", '{"k":[1,%s]}')
    ]
    lines_df = make_lines_df(spark, [f'{{"a": {{"b": {value}}}}}' for value in values])
    parsed_df = documents.parse_documents(
        lines_df, documents.build_string_schema(["a.b", "c[]"]), verbatim=True
    )
    assert sorted(row["doc"]["a"]["b"] for row in collect_records(parsed_df)) == sorted(
        values
    )


def test_long_string_is_not_truncated(spark):
    message = 'é😀 "x"\n' * 200_000
    (row,) = collect_records(
        documents.parse_members(
            make_lines_df(spark, [json.dumps({"message": message, "n": 1.5})])
        )
    )
    assert dict(row["doc"])["message"] == message


def test_set_members_upserts_keys_and_preserves_others(spark):
    lines = [
        "{}",
        '{"a":null}',
        '{"repo":1}',
        '{"repo":null,"b":{"repo":2},"c":null}',
        '{"repo":1,"repo":2}',
    ]
    updated = evaluate_column_function(
        spark, lambda col: documents.set_members(col, repo=lit('a/"b"')), lines
    )
    assert {line: json.loads(updated[line]) for line in lines} == {
        s: json.loads(s) | {"repo": 'a/"b"'} for s in lines
    }
    assert updated['{"repo":1}'].count('"repo"') == 1


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (documents.count_objects, {"[]": 0}, ["", None]),
        (
            documents.count_objects,
            {'[{},\n{"a": [1]}]': 2},
            ["{}", "[{}, 1]", "[null]", '["{}"]', "[{}"],
        ),
        (documents.to_bigint, {str(2**63 - 1): 2**63 - 1}, [str(2**63)]),
        (documents.to_bigint, {"+7": 7, "-007": -7}, [" 1", "1\n", "1.0", "", "٣"]),
        (
            documents.to_boolean,
            {"true": True, "false": False},
            ["True", "1", "t", " true", ""],
        ),
        (
            times.leading_date,
            {"2024-02-29T23:00-08:00": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "0000-01-01"],
        ),
        (
            times.leading_timestamp,
            {"2024-03-10T02:30:00+09:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10 02:30:00",
                "2024-03-10T24:00:00",
                "2024-03-10T02:30:60",
                "2024-03-10T02:30",
            ],
        ),
        (
            names.batch_date,
            {"2024/03/01/data.json": date(2024, 3, 1)},
            ["2024/02/30/data.json", "2024/03/01/data.json\n"],
        ),
    ],
)
def test_casts_require_exact_format(spark, function, accepted, refused):
    assert evaluate_column_function(
        spark, function, [*accepted, *refused]
    ) == accepted | dict.fromkeys(refused)


@pytest.mark.parametrize(
    ("arguments", "start", "end"),
    [
        ({}, datetime(2024, 6, 27), datetime(2024, 6, 30, 12)),
        (
            {"since": date(2024, 3, 1), "until": date(2024, 3, 31)},
            datetime(2024, 3, 1),
            datetime(2024, 3, 31),
        ),
        (
            {"since": date(2024, 3, 1), "num_days": 30},
            datetime(2024, 5, 31),
            datetime(2024, 6, 30),
        ),
        (
            {"since": date(2024, 6, 15), "num_days": 0},
            datetime(2024, 6, 15),
            datetime(2024, 6, 30, 12),
        ),
    ],
)
def test_time_window_resolves_bounds(arguments, start, end):
    assert TimeWindow.resolve(datetime(2024, 6, 30, 12), **arguments) == TimeWindow(
        start, end
    )


def test_date_range_rejects_negative_length():
    with pytest.raises(ValueError, match="backwards"):
        DateRange.ending(date(2024, 6, 30), -1)
