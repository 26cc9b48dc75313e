"""Tests for run windows and their bounds."""

import pytest
from pyspark.sql import functions as F

from reelmark.datasets.ratings import distinct_ratings
from reelmark.functions.times import from_epoch
from reelmark.queries.inputs import read_input
from reelmark.schedule import GO_LIVE, MICROSECOND, RunWindow, Span, get_week_start
from tests.support import at, to_epoch_seconds, get_physical_plan

WEEK = RunWindow.week(at("1998-03-29"))


def test_weekly_window_end_is_exclusive():
    assert WEEK.span() == Span(at("1998-03-29"), at("1998-04-05") - MICROSECOND)


def test_window_ending_by_go_live_covers_all_history_including_go_live():
    assert RunWindow.initial().span() == Span(None, GO_LIVE)
    assert RunWindow.week(at("1997-01-05")).span() == Span(None, GO_LIVE)


def test_watermark_narrows_but_never_widens_window():
    assert WEEK.span(after=at("1998-03-01")) == WEEK.span()
    assert WEEK.span(after=WEEK.start).first == WEEK.start + MICROSECOND
    assert (
        RunWindow.initial().span(after=at("1997-01-01")).first
        == at("1997-01-01") + MICROSECOND
    )


def test_timezone_aware_bounds_are_converted_to_utc():
    assert RunWindow(at("1998-03-29 02:00+02:00"), at("1998-04-05 00:00+00:00")) == WEEK


def test_window_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        RunWindow(WEEK.end, WEEK.start)


def test_release_cutoff_stays_at_go_live_unless_advance_is_enabled():
    assert WEEK.release_cutoff() == GO_LIVE
    assert WEEK.release_cutoff(advance=True) == WEEK.end


def test_calendar_helpers():
    assert (
        get_week_start(at("1998-04-05 03:00"))
        == get_week_start(at("1998-04-11"))
        == at("1998-04-05")
    )
    assert Span.of_month("1997-12") == Span(
        at("1997-12-01"), at("1998-01-01") - MICROSECOND
    )
    assert Span.of_month("1998-02").last == at("1998-03-01") - MICROSECOND


@pytest.mark.parametrize(
    "mark", [None, "1998-03-29", "1998-03-29 00:00:00.5", "1998-04-05"]
)
def test_epoch_and_timestamp_predicates_are_equivalent(frame, mark):
    span = WEEK.span(after=mark and at(mark))
    epoch_rows = [
        (to_epoch_seconds(day) + offset,)
        for day in ("1998-03-29", "1998-04-05")
        for offset in (-1, 0, 1)
    ]
    predicates_match = span.holds_epoch(F.col("s")) == span.holds(
        from_epoch(F.col("s"))
    )
    assert frame(epoch_rows, "s bigint").where(predicates_match).count() == len(
        epoch_rows
    )


def test_window_predicate_is_pushed_down_to_source_scan(spark, table_folder, capsys):
    source_df = read_input(spark, table_folder("sf0.001"), "raw_ratings")
    plan = get_physical_plan(distinct_ratings(source_df, WEEK.span()), capsys)
    assert f"GreaterThan(rated_epoch,{to_epoch_seconds('1998-03-29') - 1})" in plan
    assert "received_at" not in plan
