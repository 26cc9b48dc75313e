"""Test the column functions. The malformed and edge-case strings are synthetic."""

import csv
import io
import random
from datetime import date

import pytest
import regex
from pyspark.sql import functions as F

from reelmark.functions import numbers, records, text, times
from tests.support import at

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(frame):
    """Assert that a function maps each key of ``cases`` to its value."""

    def assert_cases(function, cases, input_type="string"):
        input_df = frame(enumerate(cases), f"n int, value {input_type}")
        results = dict(input_df.select("n", function(F.col("value"))).collect())
        assert {value: results[n] for n, value in enumerate(cases)} == cases

    return assert_cases


def test_strip_removes_exactly_unicode_white_space(check):
    white_space = regex.findall(r"\p{White_Space}", "".join(map(chr, range(0xD000))))
    assert list(text.WHITE_SPACE) == white_space
    padded = f"{text.WHITE_SPACE}a \t b{text.WHITE_SPACE}"
    check(
        text.strip,
        {padded: "a \t b", " \n": "", "\u200ba": "\u200ba", "àÅ": "àÅ", None: None},
    )


def test_title_case_starts_a_word_after_any_non_letter(check):
    words = [
        "neo-noir",
        "3d",
        "children's",
        "road  MOVIE",
        " a b ",
        "x\ty",
        "ÉPOPÉE",
        "врач",
        "",
    ]
    check(text.title_case, {**{word: word.title() for word in words}, None: None})
    check(text.title_case, {"ǆab ⅷ ⓐ": "Ǆab ⅷ ⓐ"})


def test_missing_tokens_require_exact_case_sensitive_match(check):
    unchanged = {value: value for value in ("none", " NA", "Null", " ")}
    check(text.missing_to_null, {**dict.fromkeys(text.MISSING_TOKENS), **unchanged})


def test_column_names_are_normalized(check):
    check(text.column_name, {" User ID": "user_id", "IMDb_URL\t": "imdb_url"})


def test_integer_parsing_never_rounds_or_trims(check):
    malformed = dict.fromkeys(
        ["1.5", "1.00", " 1", "1\n", "-1", "+1", "١", "1e3", "", ".0", None]
    )
    check(numbers.parse_int, {"007": 7, "34.0": 34, "9" * 10: None, **malformed})
    check(
        numbers.parse_bigint, {"9" * 18 + ".0": 10**18 - 1, "1" * 19: None, **malformed}
    )
    limits = {str(2**63 - 1): 2**63 - 1, str(2**63): None}
    check(numbers.parse_long, {"-7.0": -7, "1.5": None, **limits})
    check(numbers.parse_plain_int, {"34": 34, "34.0": None, **malformed})


def test_parse_double_requires_plain_decimal_notation(check):
    malformed = dict.fromkeys(["4.", ".5", "1e1", "4d", "NaN", "Infinity", " 4"])
    check(numbers.parse_double, {"4": 4.0, "-0.5": -0.5, **malformed})


def test_special_floats(check):
    check(
        numbers.is_number,
        {1.0: True, INFINITY: True, NAN: False, None: False},
        "double",
    )
    check(
        numbers.is_finite,
        {1.0: True, -INFINITY: False, NAN: False, None: False},
        "double",
    )


def test_parse_date_handles_mixed_formats(check):
    valid = {"1993-06-30": at("1993-06-30"), "5-JUL-1985": at("1985-07-05")}
    invalid = [
        "1990-02-30",
        "29-Feb-1997",
        "1993-6-30",
        "005-Jul-1985",
        "5-Jul-85",
        "0000-01-01",
    ]
    check(
        times.parse_date,
        {**valid, "08-may-1500": at("1500-05-08"), **dict.fromkeys(invalid)},
    )


def test_parse_timestamp_accepts_only_valid_timestamps(check):
    valid = ["1998-04-05 02:30:00", "1998-04-05T02:30:00", "1998-04-05 02:30:00+00:00"]
    invalid = [
        "10023",
        "1998-04-05",
        "1998-04-31 00:00:00",
        "1998-04-05 02:30:00+01:00",
        "NaT",
    ]
    check(
        times.parse_timestamp,
        {**dict.fromkeys(valid, at(valid[0])), **dict.fromkeys(invalid)},
    )


def test_epoch_seconds_are_utc_and_bounded(check):
    cases = {
        0: at("1970-01-01"),
        891743400: at("1998-04-05 02:30"),
        -1: None,
        2**31: None,
    }
    check(times.from_epoch, {**cases, 2**63 - 1: None}, "bigint")


def test_weeks_start_on_sunday_and_months_at_midnight(check):
    before = at("1998-02-28 23:59:59.999999")
    sunday = at("1998-03-01")
    check(
        times.week_start,
        {before: date(1998, 2, 22), sunday: sunday.date()},
        "timestamp_ntz",
    )
    check(times.week_end, {before: sunday, sunday: at("1998-03-08")}, "timestamp_ntz")
    check(times.month_key, {before: "1998-02", sunday: "1998-03"}, "timestamp_ntz")


def test_seconds_between_rounds_down_and_ignores_dst(check):
    start = times.timestamp(at("1998-04-05"))
    cases = {at("1998-04-06"): 86400, at("1998-04-04 23:59:59.5"): -1}
    check(lambda end: times.seconds_between(start, end), cases, "timestamp_ntz")


def test_utc_round_trip_preserves_wall_clock_time(check):
    ts = at("1998-04-05 02:30:00.000001")
    check(
        lambda t: F.unix_micros(times.as_utc(t)), {ts: 891743400000001}, "timestamp_ntz"
    )
    check(lambda t: times.as_naive(times.as_utc(t)), {ts: ts}, "timestamp_ntz")


def test_parses_records_written_by_csv_module(check):
    rng, cases = random.Random(0), {}
    for _ in range(300):
        values = [
            "".join(rng.choices('a ,"\r\n\\🎬', k=rng.randrange(4))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        cases[buffer.getvalue().removesuffix("\r\n")] = values
    check(records.split_header, cases)


def test_malformed_quoting_returns_null(check):
    check(
        records.split_record,
        dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', "a\nb", '"a"\n']),
    )


def test_very_long_records_do_not_cause_stack_overflow(check):
    cases = {'"' + 'a""' * 100_000 + '",b': 2, ",".join(['"a"'] * 100_000): 100_000}
    check(lambda record: F.array_size(records.split_record(record)), cases)
