"""Thresholds and options that can be configured per deployment."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from pathlib import Path

DEDUP_METHODS = ("arrival", "state")
DELIVERY_UNITS = ("time", "file")


@dataclass(frozen=True)
class Settings:
    """Business rules and runtime options for a lake.

    Attributes:
        cost_floor: Minimum valid event cost in USD. Meters emit small negative rounding corrections.
        usd_rate_range: Inclusive range of plausible exchange rates for an invoice already in USD.
        csat_range: Inclusive range of valid ticket satisfaction scores.
        nps_range: Inclusive range of valid Net Promoter Scores.
        anomaly_groups: Grouping columns for cost baselines.
        anomaly_threshold: Absolute robust z-score above which a cost is an outlier.
        lateness_days: Watermark delay: how far an event may lag the latest event time before ingestion drops it.
        ingest_dedup: How ingestion deduplicates event ids; see `meterlake.streaming.ingest`.
        delivery_unit: Granularity of lateness checks: all files with the same arrival `time`, or each `file`.
        landed_files_per_batch: Maximum landing files per micro-batch, or None. Does not affect results.
        bronze_files_per_batch: The equivalent limit for the stream that reads from Bronze.
        serving: Whether runs publish the serving tables.
        trailing_days: Length of the trailing cost window.
    """

    cost_floor: float = -0.01
    usd_rate_range: tuple[float, float] = (0.99, 1.01)
    csat_range: tuple[float, float] = (1, 5)
    nps_range: tuple[float, float] = (-100, 100)
    anomaly_groups: tuple[str, ...] = ("service", "metric")
    anomaly_threshold: float = 3.5
    lateness_days: int = 62
    ingest_dedup: str = "arrival"
    delivery_unit: str = "time"
    landed_files_per_batch: int | None = 100
    bronze_files_per_batch: int | None = 2000
    serving: bool = True
    trailing_days: int = 14

    def __post_init__(self) -> None:
        for name, choices in (
            ("ingest_dedup", DEDUP_METHODS),
            ("delivery_unit", DELIVERY_UNITS),
        ):
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )
        for name in (
            "lateness_days",
            "landed_files_per_batch",
            "bronze_files_per_batch",
            "trailing_days",
        ):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Read settings from a TOML file whose keys are the attribute names."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
            }
        )


DEFAULTS = Settings()
