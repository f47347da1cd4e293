"""Exceptions raised by jobs."""


class SettingsError(ValueError):
    """A setting is out of range or conflicts with another."""


class DataError(ValueError):
    """An input is missing or malformed, or failed validation in strict mode."""


class TableExistsError(FileExistsError):
    """A completed table already exists and overwriting is not enabled."""
