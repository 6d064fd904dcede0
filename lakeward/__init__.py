"""Lakeward ingests camera upload folders from an object store into a partitioned lake table."""

from lakeward.lakehouse import Lakehouse
from lakeward.session import start_session
from lakeward.settings import ConfigurationError, Settings

__all__ = ["ConfigurationError", "Lakehouse", "Settings", "start_session"]
