"""Append-only logs of run metrics. Each append writes a separate small JSON file."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake import __version__
from meterlake.sources.schemas import columns, ddl
from meterlake.storage.location import Location

_RUN_LOG_COLUMNS = columns(
    """stage string, table_name string, batch_id bigint, rows_in bigint, rows_out bigint,
    rows_quarantine bigint, counts map<string,bigint>, status string, error string, started_at timestamp,
    duration_s double, library_version string"""
)


class Journal:
    """An append-only log. Records are written immediately and without a Spark job, so they survive job failures."""

    def __init__(self, location: Location, types: Mapping[str, str], run_id: str):
        self.location = location
        self.types = {"run_id": "string", **types}
        self.run_id = run_id

    def append(self, records: Sequence[Mapping[str, object]]) -> None:
        """Append records tagged with the current run ID."""
        lines = [
            json.dumps({"run_id": self.run_id, **record}, default=_iso_text) + "\n"
            for record in records
        ]
        if lines:
            (self.location / f"{uuid.uuid4().hex}.json").write_text("".join(lines))

    def read(self) -> DataFrame:
        """Return the records of all runs."""
        self.location.make_folder()
        return self.location.spark.read.schema(ddl(self.types)).json(self.location.path)

    def this_run(self) -> DataFrame:
        """Return the records of the current run."""
        return self.read().filter(col("run_id") == self.run_id)


@dataclass
class Step:
    """Row counts that a stage reports for one table. `counts` holds any additional named metrics."""

    rows_in: int | None = None
    rows_out: int | None = None
    rows_quarantine: int | None = None
    counts: dict[str, int] = field(default_factory=dict)


class RunLog(Journal):
    """A log with one record per table processed by each stage of a run, including failures."""

    def __init__(self, location: Location, run_id: str):
        super().__init__(location, _RUN_LOG_COLUMNS, run_id)

    @contextmanager
    def step(
        self, stage: str, table_name: str, batch_id: int | None = None
    ) -> Iterator[Step]:
        """Time a block and log the counts it sets on the yielded `Step`. Exceptions are logged and re-raised."""
        step = Step()
        started_at = datetime.now(UTC)
        timer_start = time.monotonic()
        error = None
        try:
            yield step
        except BaseException as exc:
            error = f"{type(exc).__name__}: {exc}"
            raise
        finally:
            metadata = {
                "stage": stage,
                "table_name": table_name,
                "batch_id": batch_id,
                "library_version": __version__,
            }
            outcome = {"status": "FAILED" if error else "OK", "error": error}
            timing = {
                "started_at": started_at,
                "duration_s": time.monotonic() - timer_start,
            }
            self.append([metadata | asdict(step) | outcome | timing])


def _iso_text(timestamp: datetime) -> str:
    return timestamp.isoformat()
