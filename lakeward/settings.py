"""Storage layout and job settings for the data lake."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


class ConfigurationError(ValueError):
    """Raised when a required setting is missing or invalid."""


@dataclass(frozen=True)
class Settings:
    """Storage layout and limits shared by all jobs.

    The three prefixes are relative to the store root and normalized to end in a single slash.
    ``warehouse`` is where the database is created; if unset, the catalog default is used.
    ``store_options`` are Hadoop file system options such as ``fs.s3a.endpoint``.
    """

    landing_prefix: str = "uploads/"
    bronze_prefix: str = "data/"
    silver_prefix: str = "silver/"
    time_zone: str = "Europe/Madrid"

    catalog: str = "spark_catalog"
    database: str = "lake"
    table: str = "data_consolidated"
    table_format: str = "parquet"
    warehouse: str | None = None
    metastore_uri: str | None = None
    store_options: Mapping[str, str] = field(default_factory=dict)

    folders_per_tick: int = 500
    poll_seconds: int = 3

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "landing_prefix", _normalize_prefix(self.landing_prefix)
        )
        object.__setattr__(
            self, "bronze_prefix", _normalize_prefix(self.bronze_prefix) or "data/"
        )
        object.__setattr__(self, "silver_prefix", _normalize_prefix(self.silver_prefix))
        if self.folders_per_tick < 1:
            raise ConfigurationError("folders_per_tick must be at least 1")

    def required(self, name: str) -> str:
        """Return the setting ``name``, raising if it is empty: an empty prefix would match the whole store."""
        value = getattr(self, name)
        if not value:
            raise ConfigurationError(f"{name} is not set")
        return value


def _normalize_prefix(prefix: str | None) -> str:
    stripped = (prefix or "").strip("/")
    return f"{stripped}/" if stripped else ""


DEFAULTS = Settings()
