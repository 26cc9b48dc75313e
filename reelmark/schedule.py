"""The load schedule: an initial load up to go-live, then weekly windows starting on Sunday."""

from dataclasses import dataclass
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmark.functions.times import (
    EPOCH,
    format_month,
    to_naive_utc,
    timestamp,
    week_end,
)

GO_LIVE = datetime(1997, 9, 28)
WEEK = timedelta(days=7)
MICROSECOND = timedelta(microseconds=1)

_SECOND = timedelta(seconds=1)


def now() -> datetime:
    """Return the current time as naive UTC, for use when no run time is provided."""
    return to_naive_utc(datetime.now(timezone.utc))


def get_week_start(ts: datetime) -> datetime:
    """Return the start of the load week containing ``ts``."""
    return datetime.combine(ts.date() - timedelta(days=ts.isoweekday() % 7), time())


@dataclass(frozen=True)
class Span:
    """The inclusive time range ``[first, last]``, with no lower bound if ``first`` is None.

    Its predicates compare a column directly with literals to allow Parquet predicate pushdown.
    """

    first: datetime | None
    last: datetime

    @classmethod
    def of_month(cls, month_key: str) -> "Span":
        """Return the span of a ``yyyy-MM`` calendar month."""
        first = datetime.strptime(month_key, "%Y-%m")
        return cls(first, (first + timedelta(days=31)).replace(day=1) - MICROSECOND)

    def holds(self, ts: Column) -> Column:
        """Return a predicate testing whether a timestamp column is within the span."""
        in_range = ts <= timestamp(self.last)
        return (
            in_range if self.first is None else in_range & (ts >= timestamp(self.first))
        )

    def holds_epoch(self, epoch_seconds: Column) -> Column:
        """Return a predicate testing whether integer Unix epoch seconds are within the span."""
        in_range = epoch_seconds <= (self.last - EPOCH) // _SECOND
        if self.first is None:
            return in_range
        return in_range & (
            epoch_seconds > (self.first - MICROSECOND - EPOCH) // _SECOND
        )

    def overlaps_month(self, month_key: str) -> bool:
        """Return whether the span overlaps a ``yyyy-MM`` month."""
        return (
            format_month(self.first or datetime.min)
            <= month_key
            <= format_month(self.last)
        )


@dataclass(frozen=True)
class RunWindow:
    """The event-time window ``[start, end)`` processed by a run.

    A window that ends at or before go-live is the initial load, which covers all history up to
    and including go-live. A later window without a start covers the initial load and every week
    up to its end. If ``follows_mark`` is false, the high-water mark is ignored.
    """

    start: datetime | None
    end: datetime
    go_live: datetime = GO_LIVE
    follows_mark: bool = True

    def __post_init__(self) -> None:
        for name in ("start", "end", "go_live"):
            if (ts := getattr(self, name)) is not None:
                object.__setattr__(self, name, to_naive_utc(ts))
        if self.start is not None and self.start > self.end:
            raise ValueError(
                f"the window starts at {self.start}, after its end {self.end}"
            )

    @classmethod
    def initial(cls, go_live: datetime = GO_LIVE) -> "RunWindow":
        """Return the window of the initial load."""
        return cls(None, go_live, go_live)

    @classmethod
    def week(cls, start: datetime, go_live: datetime = GO_LIVE) -> "RunWindow":
        """Return the seven-day window beginning at ``start``."""
        return cls(start, start + WEEK, go_live)

    @property
    def is_initial(self) -> bool:
        """Whether this window covers only the initial load."""
        return self.end <= self.go_live

    def span(self, after: datetime | None = None) -> Span:
        """Return the time range to load, limited to times strictly after the high-water mark."""
        first, last = (
            (None, self.go_live)
            if self.is_initial
            else (self.start, self.end - MICROSECOND)
        )
        if (
            self.follows_mark
            and after is not None
            and (first is None or after >= first)
        ):
            first = after + MICROSECOND
        return Span(first, last)

    def period_end(self, event_time: Column) -> Column:
        """Return the end of the scheduled load period containing ``event_time``."""
        if not self.follows_mark:
            return timestamp(None)
        if self.start is not None and not self.is_initial:
            return week_end(event_time)
        go_live = timestamp(self.go_live)
        return F.when(event_time <= go_live, go_live).otherwise(week_end(event_time))

    def release_cutoff(self, advance: bool = False) -> datetime:
        """Return the latest release date to load, capped at go-live unless ``advance`` is set."""
        return self.end if advance else min(self.end, self.go_live)


ALL_TIME = RunWindow(None, datetime.max, follows_mark=False)
