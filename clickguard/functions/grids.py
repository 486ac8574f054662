"""Window grids that assign events to time windows.

A grid maps each event to a range of window starts, ``first_start`` to ``last_start``, in epoch seconds and in
steps of ``slide``. Events with the same range form a pane and can be pre-aggregated before being exploded
into their windows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, unix_seconds

from clickguard.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_to,
    add_seconds,
)

# Legacy deployments label window state this many minutes too early for each minute of lookback.
LEGACY_LABEL_FACTOR = 60_000


@dataclass(frozen=True)
class WindowGrid(ABC):
    """Windows of ``length`` seconds that start every ``slide`` seconds."""

    length: int = 10 * SECONDS_PER_MINUTE
    slide: int = SECONDS_PER_MINUTE

    def __post_init__(self) -> None:
        if self.length <= 0 or self.slide <= 0:
            raise ValueError(f"window length and slide must be positive: {self}")

    @abstractmethod
    def pane(self, event_time: Column | str) -> dict[str, Column]:
        """Return the ``first_start`` and ``last_start`` columns for an event at ``event_time``."""


@dataclass(frozen=True)
class SlidingGrid(WindowGrid):
    """Half-open windows that start at epoch multiples of the slide, like ``functions.window``.

    A slide longer than the window leaves gaps; for an event in a gap ``first_start`` exceeds ``last_start``.
    """

    def pane(self, event_time: Column | str) -> dict[str, Column]:
        """Return the range from the first window ending after the event to the last starting at or before it."""
        epoch_seconds = unix_seconds(event_time)
        return {
            "first_start": floor_to(epoch_seconds - self.length, self.slide)
            + self.slide,
            "last_start": floor_to(epoch_seconds, self.slide),
        }


@dataclass(frozen=True)
class HourGrid(WindowGrid):
    """Hour-aligned window grid used by the minute-state detector.

    Slides are counted from the start of each UTC hour, so a slide that doesn't divide the hour assigns
    events on either side of an hour boundary to different windows. The range is inclusive at both ends: a
    window covers one slide more than its nominal length, 11 minutes by default.
    """

    @property
    def reach(self) -> int:
        """Seconds between the starts of an event's first and last windows."""
        return self.length // self.slide * self.slide

    def pane(self, event_time: Column | str) -> dict[str, Column]:
        """Return the range from ``reach`` seconds before the event's hour-aligned slide to that slide."""
        epoch_seconds = unix_seconds(event_time)
        slide_start = epoch_seconds - pmod(
            pmod(epoch_seconds, lit(SECONDS_PER_HOUR)), lit(self.slide)
        )
        return {"first_start": slide_start - self.reach, "last_start": slide_start}

    def as_sliding(self) -> SlidingGrid:
        """Return the equivalent ``SlidingGrid``. The slide must divide the hour evenly."""
        if SECONDS_PER_HOUR % self.slide:
            raise ValueError(f"the slide doesn't divide the hour: {self}")
        return SlidingGrid(self.reach + self.slide, self.slide)

    def key(self, window_start: Column | str) -> Column:
        """Return the start of the last slide in a window."""
        return add_seconds(window_start, self.reach)

    def legacy_label(self, window_start: Column | str) -> Column:
        """Return the shifted start time that legacy deployments use as a window's state key."""
        return add_seconds(self.key(window_start), -self.reach * LEGACY_LABEL_FACTOR)
