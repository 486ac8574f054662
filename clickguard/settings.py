"""Detector configuration and properties file parsing."""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from importlib import resources
from itertools import groupby
from pathlib import Path
from typing import ClassVar, TypeVar

from pyspark.sql import DataFrame

from clickguard.errors import SettingsError
from clickguard.functions.clock import SECONDS_PER_MINUTE
from clickguard.functions.grids import HourGrid, SlidingGrid
from clickguard.functions.rules import Rules
from clickguard.operators.decode import TimeUnit
from clickguard.storage.block_list import MINUTE_SOURCE, TTL_SECONDS, WINDOW_SOURCE

log = logging.getLogger(__name__)

LATENESS_SECONDS = 20 * SECONDS_PER_MINUTE
WINDOW_TRIGGER_SECONDS = 11
MINUTE_TRIGGER_SECONDS = 5

# Environment variable that holds the path to the properties file.
SETTINGS_ENV_VAR = "stream_properties"

# Maps each ``Rules`` field to its property key. Both detectors share these thresholds.
RULE_KEYS = {
    "max_events": "rules.max.events",
    "max_ratio": "rules.max.ratio",
    "max_categories": "rules.max.categories",
}

T = TypeVar("T")

# Properties file syntax: whitespace, key-value entries and escape sequences.
_WHITESPACE = " \t\f"
_ENTRY_PATTERN = re.compile(
    rf"((?:\\.|[^\\=:{_WHITESPACE}])*)[{_WHITESPACE}]*[=:]?[{_WHITESPACE}]*((?:\\.|[^\\])*?)[{_WHITESPACE}]*"
)
_ESCAPE_PATTERN = re.compile(r"\\(?:u([0-9a-fA-F]{4})|(.))")
_CONTROL_CHARS = {"t": "\t", "n": "\n", "r": "\r", "f": "\f"}


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: (
            chr(int(match[1], 16))
            if match[1]
            else _CONTROL_CHARS.get(match[2], match[2])
        ),
        text,
    )


def _parse_entries(text: str) -> Iterator[tuple[str, ...]]:
    """Yield key-value pairs. ``=``, ``:`` or whitespace ends a key, and a trailing backslash continues a line."""
    lines = (line.lstrip(_WHITESPACE) for line in text.split("\n"))
    for line in lines:
        if line and not line.startswith(("#", "!")):
            while (len(line) - len(line.rstrip("\\"))) % 2:
                line = line[:-1] + next(lines, "")
            yield tuple(map(_unescape, _ENTRY_PATTERN.fullmatch(line).groups()))


@dataclass(frozen=True)
class Properties:
    """Parsed entries of a properties file. Keys are case-sensitive, and a duplicate key takes its last value."""

    values: Mapping[str, str]

    @classmethod
    def parse(cls, lines: Iterable[str]) -> Properties:
        """Split each line at its first ``=``, skipping comments and lines without one."""
        pairs = (
            line.partition("=")
            for line in lines
            if not line.lstrip().startswith(("#", "!"))
        )
        return cls(
            {
                key.strip(" "): value.strip(" ")
                for key, separator, value in pairs
                if separator
            }
        )

    @classmethod
    def load(cls, *paths: str) -> Properties:
        """Load the given files in order, falling back to the ``stream_properties`` path, then the bundled defaults."""
        files = [
            Path(path) for path in paths or [os.environ.get(SETTINGS_ENV_VAR)] if path
        ]
        files = files or [resources.files("clickguard") / "default.properties"]
        log.info("reading settings from %s", ", ".join(map(str, files)))
        try:
            return cls(
                dict(
                    entry
                    for file in files
                    for entry in _parse_entries(file.read_text(encoding="utf-8"))
                )
            )
        except OSError as error:
            raise SettingsError(f"cannot read the settings: {error}") from error

    def text(self, key: str) -> str:
        """Return a required, non-empty string value."""
        if not self.values.get(key):
            raise SettingsError(f"{key} is not set")
        return self.values[key]

    def positive(self, key: str, default: int | None = None) -> int:
        """Parse a positive integer (digits only). The key is required unless ``default`` is given."""
        if default is not None and key not in self.values:
            return default
        value = self.text(key)
        if not re.fullmatch("0*[1-9][0-9]*", value):
            raise SettingsError(f"{key} must be a positive whole number, not {value!r}")
        return int(value)

    def choice(self, key: str, options: Mapping[str, T], default: str) -> T:
        """Look up the configured value in ``options``, rejecting unknown values."""
        value = self.values.get(key, default)
        if value not in options:
            raise SettingsError(
                f"{key} must be one of {', '.join(options)}, not {value!r}"
            )
        return options[value]

    def rules(self) -> Rules:
        """Return the rule thresholds, using defaults for any that aren't set."""
        return Rules(
            **{
                field: self.positive(key, getattr(Rules, field))
                for field, key in RULE_KEYS.items()
            }
        )


def serialize_rules(rules: Rules) -> list[str]:
    """Serialize ``rules`` to properties lines that round-trip through ``Properties.rules``."""
    return [f"{key}={getattr(rules, field)}" for field, key in RULE_KEYS.items()]


@dataclass(frozen=True)
class WindowDetection:
    """Settings for the window detector, whose sliding event-time windows close once the watermark passes them."""

    PREFIX: ClassVar[str] = "sstreaming"
    SOURCE: ClassVar[str] = WINDOW_SOURCE
    PROFILE_KEYS: ClassVar[tuple[str, ...]] = (
        "window.duration.min",
        "slide.duration.sec",
        "cassandra.ttl",
    )

    grid: SlidingGrid = SlidingGrid()
    rules: Rules = Rules()
    ttl_seconds: int = TTL_SECONDS
    lateness_seconds: int = LATENESS_SECONDS
    time_unit: TimeUnit = TimeUnit.SECONDS

    @classmethod
    def from_properties(cls, properties: Properties) -> WindowDetection:
        """Read the ``sstreaming`` keys. Window length, slide and TTL are required."""
        units = {"s": TimeUnit.SECONDS, "ms": TimeUnit.MILLISECONDS}
        return cls(
            grid=SlidingGrid(
                properties.positive("sstreaming.window.duration.min")
                * SECONDS_PER_MINUTE,
                properties.positive("sstreaming.slide.duration.sec"),
            ),
            rules=properties.rules(),
            ttl_seconds=properties.positive("sstreaming.cassandra.ttl"),
            lateness_seconds=properties.positive(
                "sstreaming.lateness.sec", LATENESS_SECONDS
            ),
            time_unit=properties.choice("sstreaming.time.unit", units, "s"),
        )

    @staticmethod
    def trigger_seconds(properties: Properties) -> int:
        """Return the micro-batch trigger interval of the live service."""
        return properties.positive("sstreaming.trigger.sec", WINDOW_TRIGGER_SECONDS)


@dataclass(frozen=True)
class MinuteDetection:
    """Settings for the minute-state detector.

    Its running totals accept arbitrarily late events and time out after one window length of inactivity.
    With ``rewrite_on_timeout``, a bot is written again when its state times out, which resets its TTL.
    """

    PREFIX: ClassVar[str] = "dstreaming"
    SOURCE: ClassVar[str] = MINUTE_SOURCE
    PROFILE_KEYS: ClassVar[tuple[str, ...]] = (
        "window.duration.min",
        "window.slide.min",
        "cassandra.ttl",
    )

    grid: HourGrid = HourGrid()
    rules: Rules = Rules()
    ttl_seconds: int = TTL_SECONDS
    rewrite_on_timeout: bool = False

    @property
    def idle_seconds(self) -> int:
        """Seconds of inactivity after which state times out."""
        return self.grid.length

    @classmethod
    def from_properties(cls, properties: Properties) -> MinuteDetection:
        """Read the ``dstreaming`` keys. Window length, slide and TTL are required."""
        bool_options = {"true": True, "false": False}
        return cls(
            grid=HourGrid(
                properties.positive("dstreaming.window.duration.min")
                * SECONDS_PER_MINUTE,
                properties.positive("dstreaming.window.slide.min") * SECONDS_PER_MINUTE,
            ),
            rules=properties.rules(),
            ttl_seconds=properties.positive("dstreaming.cassandra.ttl"),
            rewrite_on_timeout=properties.choice(
                "dstreaming.timeout.rewrite", bool_options, "false"
            ),
        )

    @staticmethod
    def trigger_seconds(properties: Properties) -> int:
        """Return the micro-batch trigger interval of the live service."""
        return properties.positive("dstreaming.interval.sec", MINUTE_TRIGGER_SECONDS)


Detection = WindowDetection | MinuteDetection


def load_valid_profiles(
    settings_df: DataFrame, detection_cls: type[Detection]
) -> Iterator[tuple[str, Detection]]:
    """Yield the valid profiles from a table of properties lines (``profile``, ``line_no``, ``line``).

    A profile only sets window length, slide and TTL, so all profiles are evaluated with the same rules. Profiles are
    configuration, so they are parsed on the driver, one at a time. Invalid ones are logged with the offending key
    and skipped.
    """
    allowed_keys = {
        f"{detection_cls.PREFIX}.{key}" for key in detection_cls.PROFILE_KEYS
    }
    lines = settings_df.orderBy("profile", "line_no").toLocalIterator()
    for profile, rows in groupby(lines, lambda row: row.profile):
        values = Properties.parse(row.line for row in rows).values
        try:
            detection = detection_cls.from_properties(
                Properties({key: values[key] for key in allowed_keys & values.keys()})
            )
        except SettingsError as error:
            log.warning("profile %r is refused: %s", profile, error)
        else:
            log.info("profile %r runs with %s", profile, detection)
            yield profile, detection
