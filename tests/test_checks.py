"""Test data cleaning, key handling and table constraints."""

import pytest

from reelmark import schemas
from reelmark.datasets import MOVIES, RATINGS, USERS
from reelmark.operators.cleaning import (
    apply_types,
    normalize_columns,
    normalize_nulls,
    union_all,
)
from reelmark.operators.incremental import get_high_water_mark, split_late_records
from reelmark.operators.keys import deduplicate_and_flag_conflicts, get_latest_per_key
from reelmark.operators.quality import (
    ColumnCheck,
    check_columns,
    find_key_violations,
    profile_nulls,
)
from reelmark.runtime.scratch import Scratch
from tests.support import at, rows_of

NAN = float("nan")


def test_column_check_is_case_sensitive_and_ignores_order():
    assert check_columns(["b", "a"], ["a", "b"]) == ColumnCheck([], [])
    assert check_columns(["A", "b"], ["a", "b"]) == ColumnCheck(
        missing=["a"], extra=["A"]
    )


def test_normalize_columns_raises_on_name_collision(frame):
    with pytest.raises(ValueError, match="collide"):
        normalize_columns(frame([], "`User ID` int, user_id int"))


def test_normalize_nulls_handles_special_characters_in_column_names(frame):
    df = frame([("NA", "x")], "`a.b` string, `c``d` string")
    assert rows_of(normalize_nulls(df), "a.b", "c`d") == [(None, "x")]


def test_float_ids_are_not_rounded(frame):
    df = frame([(1.0,), (1.5,), (NAN,)], "id double")
    assert rows_of(apply_types(df, schemas.columns(id=schemas.BIGINT))) == [
        (None,),
        (None,),
        (1,),
    ]


def test_parses_csv_columns_by_name_and_keeps_extra_columns(frame):
    schema = "` Timestamp` string, `User ID` string, item_id string, rating string, channel string"
    parsed_df = RATINGS.parse(frame([("9", "1.0", "x", "4.5", "web")], schema))
    assert rows_of(parsed_df, *RATINGS.raw_schema.names, "channel") == [
        (1, None, 4.5, 9, "web")
    ]


def test_union_matches_columns_by_name(frame):
    union_df = union_all([frame([(1, 2)], "a int, b int"), frame([(3,)], "b int")])
    assert rows_of(union_df) == [(None, 3), (1, 2)]


def test_null_profile_counts_nulls_nans_and_tokens(frame):
    df = frame(
        [(1, "NA", NAN), (2, " ", None), (3, "none", 1.0)], "i int, s string, d double"
    )
    assert rows_of(profile_nulls(df)) == [("d", 2, 3, 3), ("s", 1, 3, 3)]


def test_key_violations_distinguish_duplicates_from_conflicts(frame):
    rows = [(1, NAN), (1, NAN), (2, None), (2, NAN), (3, 1.0), (None, 1.0)]
    assert rows_of(find_key_violations(frame(rows, "k int, v double"), ["k"])) == [
        (None, 1, 1, "null_key"),
        (1, 2, 1, "repeat"),
        (2, 2, 2, "conflict"),
    ]


@pytest.mark.parametrize("values", [["a"], ["a", "b"]])
def test_conflict_detection_is_null_safe(frame, values):
    pairs = [(1, None), (1, None), (2, None), (2, 5), (3, 5), (3, 5), (4, 5), (4, 6)]
    df = frame([(*pair, "x") for pair in pairs], "k int, a int, b string").select(
        "k", *values
    )
    actual = rows_of(deduplicate_and_flag_conflicts(df, ["k"]), "k", "is_conflict")
    assert actual == [(1, False), (2, True), (3, False), (4, True)]


def test_latest_per_key_takes_all_columns_from_same_row(frame):
    versions = [(1, 1, 9, "old"), (1, 2, 3, "tied"), (1, 2, 4, None)]
    df = frame(versions, "k int, t int, r int, s string")
    assert rows_of(get_latest_per_key(df, ["k"], ["t", "r"])) == [(1, 2, 4, None)]


def test_not_null_is_enforced(frame):
    movies_df = frame(
        [(1, None, None, None, None), (2, "", None, None, None)], schemas.MOVIES
    )
    valid_df, rejected_df = MOVIES.rules.conform(movies_df)
    assert rows_of(valid_df, "item_id") == [(2,)]
    assert rows_of(rejected_df, "item_id", "reason") == [(1, "bad_movie_title")]


def test_validation_rejects_all_rows_of_invalid_key(spark, frame):
    rows = [
        (1, "34", "F"),
        (1, "34", "F"),
        (2, "34", "F"),
        (2, "forty", "F"),
        (3, "34.5", "F"),
        (4, "34.5", "FEMALE"),
        (None, "1", "F"),
        (None, "2", "F"),
    ]
    users_df = frame([(*row, None, None) for row in rows], schemas.RAW_USERS)
    with Scratch(spark) as scratch:
        valid_df, rejected_df = USERS.rules.admit(users_df, scratch)
        assert rows_of(valid_df) == [(1, "F", 34, None, None)]
        assert rows_of(rejected_df, "user_id", "age", "reason") == [
            (None, "1", "null_key"),
            (None, "2", "null_key"),
            (2, "34", "key_conflict"),
            (2, "forty", "key_conflict"),
            (3, "34.5", "bad_age"),
            (4, "34.5", "bad_gender"),
        ]


def test_high_water_mark_is_max_valid_value_per_dataset(frame):
    entries = [
        ("gold", "ratings", "1998-03-02T00:00:00"),
        ("gold", "ratings", "1998-03-01 00:00:00"),
        ("gold", "ratings", "10023"),
        ("gold", "Ratings", "1999-01-01 00:00:00"),
        ("silver", "ratings", "pending"),
    ]
    ledger_df = frame(entries, "layer string, dataset_name string, max_value string")
    assert get_high_water_mark(ledger_df, "gold", "ratings") == at("1998-03-02")
    assert get_high_water_mark(ledger_df, "silver", "ratings") is None


def test_records_at_watermark_are_late_and_none_are_late_without_watermark(frame):
    boundary_row = (at("1998-03-02"),)
    later_row = (at("1998-03-02 00:00:01"),)
    df = frame([boundary_row, later_row], "t timestamp_ntz")
    assert list(map(rows_of, split_late_records(df, "t", boundary_row[0]))) == [
        [later_row],
        [boundary_row],
    ]
    assert list(map(rows_of, split_late_records(df, "t", None))) == [
        [boundary_row, later_row],
        [],
    ]
