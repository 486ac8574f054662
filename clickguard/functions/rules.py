"""Bot detection rules based on event rate, click-to-view ratio and distinct category count."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, greatest, lit


def _ratio(clicks: Column, views: Column) -> Column:
    return call_function("div", clicks, greatest(views, lit(1)))


def event_count() -> Column:
    """Return the sum of clicks and views."""
    return col("clicks") + col("views")


def click_ratio() -> Column:
    """Return clicks per view using integer division, treating zero views as one."""
    return _ratio(col("clicks"), col("views"))


@dataclass(frozen=True)
class Rules:
    """Per-window detection thresholds. A rule is violated only when its threshold is strictly exceeded.

    The properties read the columns ``clicks``, ``views`` and ``n_categories``. As a window accumulates events,
    rate and category violations are permanent, but a ratio violation can clear when more views arrive.
    """

    max_events: int = 1000
    max_ratio: int = 5
    max_categories: int = 5

    def exceeded_by(
        self, n_events: Column, ratio: Column, n_categories: Column
    ) -> dict[str, Column]:
        """Compare each metric with its threshold and return one named boolean column per rule."""
        return {
            "by_rate": n_events > self.max_events,
            "by_ratio": ratio > self.max_ratio,
            "by_categories": n_categories > self.max_categories,
        }

    def broken_by(self, clicks: Column, views: Column, n_categories: Column) -> Column:
        """Return whether the given counts violate any rule."""
        violations = self.exceeded_by(
            clicks + views, _ratio(clicks, views), n_categories
        )
        return (
            violations["by_rate"] | violations["by_ratio"] | violations["by_categories"]
        )

    def is_bot(self, clicks: int, views: int, n_categories: int) -> bool:
        """Apply the ``broken_by`` check to Python integers."""
        ratio = clicks // max(views, 1)
        return (
            clicks + views > self.max_events
            or ratio > self.max_ratio
            or n_categories > self.max_categories
        )

    def are_bots(
        self, clicks: np.ndarray, views: np.ndarray, n_categories: np.ndarray
    ) -> np.ndarray:
        """Apply the ``broken_by`` check to NumPy arrays."""
        ratio = clicks // np.maximum(views, 1)
        return (
            (clicks + views > self.max_events)
            | (ratio > self.max_ratio)
            | (n_categories > self.max_categories)
        )

    def could_be_bots(
        self, clicks: np.ndarray, views: np.ndarray, n_categories: np.ndarray
    ) -> np.ndarray:
        """Apply the ``breakable`` check to NumPy arrays."""
        return self.are_bots(clicks, views, n_categories) | (clicks > self.max_ratio)

    @property
    def verdicts(self) -> dict[str, Column]:
        """A row's violation flags: ``by_rate``, ``by_ratio`` and ``by_categories``."""
        return self.exceeded_by(event_count(), click_ratio(), col("n_categories"))

    @property
    def broken(self) -> Column:
        """Whether a row violates any rule."""
        return self.broken_by(col("clicks"), col("views"), col("n_categories"))

    @property
    def breakable(self) -> Column:
        """Whether a subset of a row's events could violate a rule: either all events or only the clicks."""
        return self.broken | (col("clicks") > self.max_ratio)
