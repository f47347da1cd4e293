"""Spark pipelines for estimating national and regional research spending from business survey responses."""

from grossup.errors import DataError, SettingsError, TableExistsError
from grossup.settings import Clips, Settings, Trim

__all__ = [
    "Clips",
    "DataError",
    "Settings",
    "SettingsError",
    "TableExistsError",
    "Trim",
]
__version__ = "0.1.0"
