"""Configuration for scheduled warehouse runs."""

from dataclasses import dataclass
from datetime import timedelta

from reelmark.datasets.users import TRACKED_ATTRIBUTES
from reelmark.functions.times import DATE_FORMATS, date_format_to_regex


@dataclass(frozen=True)
class RunPolicy:
    """Settings for a pipeline run.

    Attributes:
        attempts: The maximum number of attempts per dataset in each layer.
        max_age: How long after its last change a source still counts as fresh.
        advance_cutoff: Whether to include movies released after go-live, up to the window's end.
        tracked: The user attributes that trigger a new SCD Type 2 version when they change.
        date_formats: The formats used to parse release dates; the first match is used.
    """

    attempts: int = 2
    max_age: timedelta = timedelta(days=7)
    advance_cutoff: bool = False
    tracked: tuple[str, ...] = TRACKED_ATTRIBUTES
    date_formats: tuple[str, ...] = DATE_FORMATS

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("a run needs at least one attempt")
        for date_format in self.date_formats:
            date_format_to_regex(date_format)


DEFAULT_POLICY = RunPolicy()
