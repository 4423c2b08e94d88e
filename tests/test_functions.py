from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, from_json, lit, transform

from racelake.functions import arrays, json_text, parsing, racing, values
from tests.builders import make_df


def apply(spark, column_fn, inputs, data_type="STRING"):
    df = make_df(
        spark, f"n INT, x {data_type}", [{"n": n, "x": x} for n, x in enumerate(inputs)]
    )
    return [
        value
        for _, value in sorted(
            df.select("n", column_fn(col("x"))).collect(), key=lambda row: row.n
        )
    ]


def assert_function_outputs(spark, column_fn, cases, data_type="STRING"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_canonical_int_accepts_optional_sign_and_up_to_nine_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        ["", "x", "7.0", "1e1", "7\n", "\t7", "1234567890", "٧", "- 7", None]
    )
    assert_function_outputs(
        spark,
        parsing.canonical_int,
        {"7": 7, "007": 7, " +7 ": 7, "-999999999": -999999999, **invalid_cases},
    )


def test_clock_strings_are_parsed_to_milliseconds(spark):
    valid_cases = {
        "5.001": 5001,
        "23.418": 23418,
        "1:31.204": 91204,
        "12:00.000": 720000,
        "1:02:03.004": 3723004,
    }
    invalid_cases = dict.fromkeys(
        [
            "",
            "23,418",
            "23.4",
            "123.000",
            "1:2.000",
            "--:--",
            " 5.001",
            "1:00:00:00.000",
            None,
        ]
    )
    assert_function_outputs(
        spark,
        parsing.clock_ms,
        {**valid_cases, "10:00:00.000": 36_000_000, **invalid_cases},
    )


def test_points_are_parsed_as_exact_decimals(spark):
    assert_function_outputs(
        spark,
        parsing.exact_points,
        {"25": 25, "0.1": Decimal("0.1"), ".5": None, "-1": None, "1e1": None},
    )


def test_only_valid_dates_and_times_are_parsed(spark):
    assert_function_outputs(
        spark,
        parsing.calendar_day,
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
    )
    time_cases = {
        "02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "24:00:00Z": None,
        "02:30:00": None,
    }
    assert_function_outputs(
        spark,
        lambda time: parsing.parse_utc_timestamp(lit("2024-03-10"), time),
        time_cases,
    )


def test_nan_to_null_keeps_infinity_and_finite_nulls_it(spark):
    assert apply(spark, values.nan_to_null, [1.5, nan, -inf, None], "DOUBLE") == [
        1.5,
        None,
        -inf,
        None,
    ]
    assert apply(spark, values.finite, [1.5, nan, -inf, inf], "DOUBLE") == [
        1.5,
        None,
        None,
        None,
    ]


def test_durations_include_whole_days(spark):
    cases = {86_490_500_000: 86490.5, -1: -0.000001, None: None}
    assert_function_outputs(
        spark,
        lambda micros: values.duration_seconds(values.micros_interval(micros)),
        cases,
        "BIGINT",
    )
    assert (
        spark.range(1)
        .select(values.duration_seconds(expr("INTERVAL 2 MINUTES")))
        .first()[0]
        == 120
    )


def test_timestamp_text_ignores_session_time_zone(spark):
    cases = {
        datetime(2024, 3, 10, 2, 30): "2024-03-10T02:30:00",
        datetime(2024, 11, 3, 1, 30, 0, 120_000): "2024-11-03T01:30:00.120000",
        None: None,
    }
    assert_function_outputs(spark, values.timestamp_text, cases, "TIMESTAMP_NTZ")


def test_is_well_formed_requires_exactly_one_json_object(spark):
    # Synthetic, deliberately malformed JSON.
    malformed_json = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]}",
        '{}],"x":[{}',
        '{}],"items":[{}',
        '{"a":1}],"closed":true} junk',
        "{1.5:2}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":"\\q"}',
    ]
    non_objects = ["[{}]", "null", "7", '"text"', "", "<html>", None]
    assert_function_outputs(
        spark,
        json_text.is_well_formed,
        {
            "{}": True,
            ' {"a":\n[1]}\n': True,
            **dict.fromkeys(malformed_json + non_objects, False),
        },
    )


def test_field_type_mismatch_does_not_invalidate_document(spark):
    texts = ['{"inner":"text","n":7}', '{"N":7}', '{"n":7']
    decoded = apply(
        spark,
        lambda text: json_text.decode_json(text, "n STRING, inner STRUCT<a STRING>"),
        texts,
    )
    assert decoded == [("7", None), (None, None), None]


def test_encode_json_preserves_order_nulls_unicode_and_raw_fields(spark):
    fields = {
        "z": lit("São"),
        "raw": lit('{"w":1.0}'),
        "gone": lit(None).cast("string"),
        "a": lit(1),
    }
    encoded = (
        spark.range(1).select(json_text.encode_json(fields, raw=["raw"])).first()[0]
    )
    assert encoded == '{"z":"São","raw":{"w":1.0},"gone":null,"a":1}'


EDGE_CASE_TEXT = st.text(alphabet=' \n"\\ué0e9{🌧\u2028')
JSON_VALUES = st.recursive(
    st.none()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | EDGE_CASE_TEXT,
    lambda children: st.lists(children) | st.dictionaries(EDGE_CASE_TEXT, children),
    max_leaves=8,
)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(EDGE_CASE_TEXT, JSON_VALUES, max_size=3),
        min_size=10,
        max_size=20,
    )
)
def test_compact_json_produces_equivalent_single_line_json(spark, documents):
    lines = apply(
        spark,
        json_text.compact_json,
        [json.dumps(document, indent=2) for document in documents],
    )
    assert lines == [
        json.dumps(document, ensure_ascii=False, separators=(",", ":"))
        for document in documents
    ]


def test_compact_json_keeps_unpaired_surrogate_escaped(spark):
    assert_function_outputs(
        spark,
        json_text.compact_json,
        {r'{"a":"\ud83c \\u00e9 \u00E9\u0022"}': r'{"a":"\ud83c \\u00e9 é\u0022"}'},
    )


def test_group_sorted_starts_new_group_on_key_change(spark):
    def group_keys(text):
        return transform(
            arrays.group_sorted(from_json(text, "ARRAY<STRUCT<k INT>>"), "k"),
            lambda group: group["k"],
        )

    assert_function_outputs(
        spark,
        group_keys,
        {
            '[{"k":1},{"k":1},{"k":2},{"k":5},{"k":5}]': [[1, 1], [2], [5, 5]],
            "[]": [],
            None: None,
        },
    )


def test_races_sort_numerically_with_non_numeric_rounds_last(spark):
    expected = [
        (2023, "x"),
        (2024, "02"),
        (2024, "2"),
        (2024, "9"),
        (2024, "10"),
        (2024, "final"),
    ]
    races_df = make_df(
        spark,
        "season INT, round STRING",
        [{"season": s, "round": r} for s, r in reversed(expected)],
    )
    assert races_df.orderBy(racing.race_sort_key()).collect() == expected
