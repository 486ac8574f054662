"""Exceptions for errors that the user can fix."""


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid. The message includes the config key."""
