"""Column expressions against hand-written cases. The broken records are made up for the tests."""

import json
from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col, lit, struct

from rosterlake.functions import dates, places, records
from rosterlake.reports.log_health import field_types
from rosterlake.schemas import STRING, TIMESTAMP, schema_of
from rosterlake.sources.messages import (
    decode_messages,
    rejection_reason,
    with_rejection_reason,
)
from tests.awkward_data import MALFORMED_JSON, VALUES
from tests.support import at, make_df, messages, collect_rows


def evaluate_column_function(spark, column_fn, inputs, data_type=STRING):
    input_df = make_df(
        spark, [{"input": value} for value in inputs], schema_of(input=data_type)
    )
    return dict(collect_rows(input_df, "input", column_fn(col("input"))))


def test_decoding_and_rejection_reasons(spark):
    cases = {
        '{"id":"1","zipcode":1234,"other":1}': ("1", "1234", None),
        '{"id":{"x":1},"zipcode":true}': ('{"x":1}', "true", None),
        '{"id":1.50,"zipcode": 1e400 }': ("1.50", "1e400", None),
        '{"id":12345678901234567890.1,"zipcode":-0}': (
            "12345678901234567890.1",
            "-0",
            None,
        ),
        '{"id":[1E3,2,":2.0"],"zipcode":"\\",1.0,"}': (
            '[1E3,2,":2.0"]',
            '",1.0,',
            None,
        ),
        '{"id":1.5,1.5:2}': (None, None, "not_object"),
        '{"id":01.5}': (None, None, "not_object"),
        '{"id":"8","id":"9"}': ("9", None, None),
        '  {"id":"\\u00e9\\n"} trailing': ("é\n", None, None),
        '{"id":""}': ("", None, None),
        '{"id":"8","id":null,"zipcode":"1"}': (None, "1", "no_id"),
        '{"ID":"7"}': (None, None, "no_id"),
        '{"id":"1","zipcode":{"a":tru},"b":1}': (None, None, "not_object"),
        '{"id":"1",': (None, None, "not_object"),
        '[{"id":"4"}]': (None, None, "not_object"),
        "null": (None, None, "not_object"),
        " ": (None, None, "not_object"),
        "": (None, None, "empty"),
        None: (None, None, "null_value"),
    }
    decoded_df = decode_messages(messages(spark, cases)).orderBy("log_offset")
    assert collect_rows(decoded_df, "id", "zipcode", rejection_reason()) == list(
        cases.values()
    )


def test_is_json_value_requires_exactly_one_complete_value(spark):
    expected = dict.fromkeys(VALUES, True)
    expected |= dict.fromkeys([*MALFORMED_JSON, "[1", '"a', None], False)
    assert evaluate_column_function(spark, records.is_json_value, expected) == expected


@pytest.fixture(scope="module")
def damaged_records():
    """Build a fuzz corpus by applying up to three random mutations to valid records."""
    rng = Random(3)
    seed_records = [
        '{"id":"a1","city":"x\\"y\\\\","email":null}',
        '{"city": "\\u00e9 \\"id\\":", "id": "", "id": "b"}',
        '{"id":"c","tags":["a",": ","b"],"place":{"id":"d"},"n":12}',
        '{"id":"e","id":null}',
    ]
    fragments = [*'{}[]",:\\ \t\n1ué', "", "", "null", '"id":']
    texts = set(VALUES + MALFORMED_JSON + seed_records)
    while len(texts) < 6_000:
        text = rng.choice(seed_records)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(3) :]
        texts.add(text)
    return sorted(texts)


def parse_leading_json_value(text):
    """Return the leading JSON value and the remaining text, or ``None`` if parsing fails."""

    def reject_constant(constant):
        raise ValueError(constant)

    text = text.lstrip(" \t\r\n")
    try:
        value, end = json.JSONDecoder(parse_constant=reject_constant).raw_decode(text)
    except ValueError:
        return None
    return value, text[end:].strip(" \t\r\n")


def parse_leading_json_object(text):
    parsed = parse_leading_json_value(text)
    return parsed[0] if parsed and isinstance(parsed[0], dict) else None


def test_is_json_value_matches_python_parser(spark, damaged_records):
    expected = {
        text: (parse_leading_json_value(text) or (None, "bad"))[1] == ""
        for text in damaged_records
    }
    assert evaluate_column_function(spark, records.is_json_value, expected) == expected


def test_every_message_is_either_valid_or_rejected(spark, damaged_records):
    def get_expected_reason(text):
        parsed = parse_leading_json_object(text)
        if parsed is None:
            return "not_object" if text else "empty"
        return "no_id" if parsed.get("id") is None else None

    validated_df = decode_messages(
        with_rejection_reason(messages(spark, damaged_records))
    )
    reasons = collect_rows(
        validated_df.orderBy("log_offset"), "reason", rejection_reason()
    )
    expected = {text: (get_expected_reason(text),) * 2 for text in damaged_records}
    assert dict(zip(damaged_records, reasons)) == expected
    assert (
        sum(
            evaluate_column_function(
                spark, records.is_plain_record, damaged_records
            ).values()
        )
        > 50
    )


def test_field_types_of_fuzzed_records_match_python_parser(spark, damaged_records):
    json_type_names = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    expected = Counter(
        (field_name, json_type_names.get(type(value), "number"))
        for text in damaged_records
        for field_name, value in (parse_leading_json_object(text) or {}).items()
    )
    report = field_types(messages(spark, damaged_records)).collect()
    assert {
        (row.field_name, row.json_type): row.message_count for row in report
    } == expected


def test_long_records_are_validated_in_full(spark):
    escapes = "\\n" * 100_000
    members = ',"a":"b"' * 50_000
    valid_records = [f'{{"id":"{escapes}"}}', f'{{"id":"1"{members}}}']
    expected = dict.fromkeys(valid_records, True) | {
        text[:-1]: False for text in valid_records
    }
    assert (
        evaluate_column_function(spark, records.is_plain_record, expected) == expected
    )
    assert (
        evaluate_column_function(spark, records.json_shape, valid_records)[
            valid_records[0]
        ]
        == '{"id":""}'
    )


def test_member_types_distinguishes_quoted_from_unquoted_values(spark):
    text = (
        '{"a":"1","b":1,"c":"true","d":false,"e":"{}","f":{},"g":[],"h":null,"\\"":""}'
    )
    long_text = '{"a":"' + "\\n" * 100_000 + '"}'
    actual = evaluate_column_function(spark, records.member_types, [text, long_text])
    assert "".join(member["field_name"] for member in actual[text]) == 'abcdefgh"'
    assert [member["json_type"] for member in actual[text]] == (
        "string number string boolean string object array null string".split()
    )
    assert actual[long_text] == [{"field_name": "a", "json_type": "string"}]


def test_clean_place_replaces_each_disallowed_code_point(spark):
    expected = {
        None: "unknown",
        "": "",
        "001": "001",
        "St. Vok ": "St__Vok_",
        "Kal-Dom_x": "Kal-Dom_x",
        "Win–Sal": "Win_Sal",
        "é😀/": "___",
    }
    assert evaluate_column_function(spark, places.clean_place, expected) == expected


def test_partition_path_requires_three_non_hive_style_segments(spark):
    expected = {
        "a/001/c": "c",
        "a/b/": "",
        "a/b": None,
        "a/b/c/d": None,
        "a/b/city=c": None,
    }
    assert (
        evaluate_column_function(
            spark, lambda path: places.parse_partition_path(path)["city"], expected
        )
        == expected
    )


def test_age_counts_completed_years_from_strictly_parsed_dates(spark):
    def compute_age(dob_col):
        return dates.age_in_years(dates.parse_strict_date(dob_col), date(2025, 2, 28))

    expected = {"2000-02-28": 25, "2000-02-29": 24, "2000-03-01": 24, "2025-02-28": 0}
    expected |= dict.fromkeys(
        ["2001-02-29", "2000-2-1", " 2000-01-01", "2000-01-01T00:00", None]
    )
    assert evaluate_column_function(spark, compute_age, expected) == expected


def test_day_and_hour_truncation_uses_utc(spark):
    timestamp = at(2, microseconds=-1)

    def truncate_to_day_and_hour(timestamp_col):
        hour = dates.interval_start(timestamp_col, dates.HOUR_SECONDS)
        return struct(dates.to_utc_date(timestamp_col).alias("day"), hour.alias("hour"))

    actual = evaluate_column_function(
        spark, truncate_to_day_and_hour, [timestamp], TIMESTAMP
    )
    assert actual == {timestamp: {"day": date(2025, 3, 1), "hour": at(1, hours=23)}}


def test_time_between_is_floored(spark):
    def compute_elapsed_seconds(timestamp_col):
        return dates.time_between("seconds", lit(at()), timestamp_col)

    expected = {at(microseconds=999_999): 0, at(seconds=1): 1, at(microseconds=-1): -1}
    assert (
        evaluate_column_function(spark, compute_elapsed_seconds, expected, TIMESTAMP)
        == expected
    )
