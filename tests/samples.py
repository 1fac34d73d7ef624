"""Builders for small hand-written test inputs. All names, addresses and amounts are fictional."""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs import masters
from meterlake.lake import Lake
from meterlake.plans.events import Dimensions
from meterlake.sources import schemas
from meterlake.sources.json_events import with_event_time

FEEDS = {
    "usage_events": schemas.EVENT_FIELDS | schemas.EVENT_ARRIVAL,
    "usage_lines": schemas.USAGE_LINES,
    "csv_lines": schemas.CSV_LINES,
    **{
        source.name: source.fields | schemas.SNAPSHOT_ARRIVAL
        for source in schemas.SOURCES
    },
}
EXPORT_DAY = date(2025, 9, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_line_numbers = itertools.count(2, step=3)


def delivery(batch_id: int) -> dict:
    """Return ingestion metadata for the next row of a batch. Line numbers increase in row creation order."""
    ingest_ts = datetime(2025, 9, 2, tzinfo=UTC) + timedelta(days=batch_id)
    return {
        "ingest_ts": ingest_ts,
        "source_file": f"meter/batch_{batch_id}.jsonl",
        "line_no": next(_line_numbers),
    }


def export(day: date = EXPORT_DAY) -> dict:
    """Return ingestion metadata for the next row of a snapshot."""
    return {
        "ingest_date": day,
        "source_file": f"crm/{day}.csv",
        "line_no": next(_line_numbers),
    }


def event(
    event_id: str | None,
    time: str | None = "2025-08-10T02:00:00Z",
    delivered: int = 0,
    **overrides,
) -> dict:
    defaults = {
        "org_id": "acme",
        "resource_id": "vm-1",
        "service": "compute",
        "cloud_region": "eu-west",
    }
    defaults |= {
        "metric": "cpu_hours",
        "value_raw": "4",
        "unit": "hours",
        "cost_usd_increment": 2.0,
        "schema_version": 2,
    }
    return {
        "event_id": event_id,
        "event_time": time,
        **defaults,
        **delivery(delivered),
        **overrides,
    }


def line(text: str, delivered: int = 0) -> dict:
    return {"line_text": text, **delivery(delivered)}


def event_line(
    event_id: str | None,
    time: str | None = "2025-08-10T02:00:00Z",
    delivered: int = 0,
    **overrides,
) -> dict:
    row = event(event_id, time, **overrides)
    fields = {
        schemas.EVENT_JSON_KEYS.get(name, name): row[name]
        for name in row
        if name not in schemas.EVENT_ARRIVAL
    }
    return line(json.dumps(fields), delivered)


def org(org_id: str | None = "acme", day: date = EXPORT_DAY, **overrides) -> dict:
    return {
        "org_id": org_id,
        "org_name": "Acme",
        "plan_tier": "pro",
        "is_enterprise": False,
        **export(day),
        **overrides,
    }


def resource(
    resource_id: str | None = "vm-1", day: date = EXPORT_DAY, **overrides
) -> dict:
    return {
        "resource_id": resource_id,
        "org_id": "acme",
        "resource_state": "running",
        **export(day),
        **overrides,
    }


def invoice(
    invoice_id: str | None,
    day: date = EXPORT_DAY,
    subtotal: str | None = "100",
    **overrides,
) -> dict:
    defaults = {
        "org_id": "acme",
        "billing_month": date(2025, 8, 1),
        "taxes": Decimal(0),
        "currency": "USD",
    }
    amounts = {"subtotal": subtotal and Decimal(subtotal), "exchange_rate_to_usd": 1.0}
    return {"invoice_id": invoice_id, **defaults, **amounts, **export(day), **overrides}


def csv_file(
    source: schemas.Source,
    lines: Iterable[str],
    day: date = EXPORT_DAY,
    suffix: str = "a",
) -> list[dict]:
    """Return `csv_lines` rows for one file: a header followed by the given lines."""
    file_metadata = {
        "source_name": source.name,
        "source_file": f"crm/{day}/{source.name}_{suffix}.csv",
    }
    return [
        {**export(day), **file_metadata, "line_text": text}
        for text in [",".join(source.fields), *lines]
    ]


def arrow_table(feed: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in FEEDS[feed].items()}),
    )


def make_dataframe(
    spark: SparkSession, feed: str, rows: Iterable[Mapping]
) -> DataFrame:
    rows = spark.createDataFrame(arrow_table(feed, rows))
    return with_event_time(rows) if feed == "usage_events" else rows


def dimensions(
    spark: SparkSession, orgs: Iterable[Mapping] = (), resources: Iterable[Mapping] = ()
) -> Dimensions:
    """Build dimensions from the given snapshot rows, defaulting to one organisation with one resource."""
    return Dimensions.from_snapshots(
        make_dataframe(spark, "customer_orgs", orgs or [org()]),
        make_dataframe(spark, "cloud_resources", resources or [resource()]),
    )


def store_dimensions(lake: Lake) -> None:
    masters.load_orgs(lake, make_dataframe(lake.spark, "customer_orgs", [org()]))
    masters.load_resources(
        lake, make_dataframe(lake.spark, "cloud_resources", [resource()])
    )


def write_landing(
    folder: Path, on_top_of: Path | None = None, **rows: Iterable[Mapping]
) -> str:
    """Write one Parquet file per feed to a landing zone, prepending the rows from `on_top_of` if it is set."""
    folder.mkdir(exist_ok=True)
    for feed in FEEDS:
        table = arrow_table(feed, rows.get(feed, ()))
        if on_top_of:
            table = pa.concat_tables(
                [
                    pq.read_table(on_top_of / f"{feed}.parquet", schema=table.schema),
                    table,
                ]
            )
        pq.write_table(table, folder / f"{feed}.parquet")
    return str(folder)


def data_files(folder: object) -> set[Path]:
    """Return the Parquet data files under a folder. Spark never reuses file names, so equal sets mean no rewrites."""
    return {
        file
        for file in Path(str(folder).removeprefix("file:")).rglob("*.parquet")
        if "_index" not in file.parts
    }


def land_files(
    folder: Path, batches: Iterable[Iterable[Mapping]], interval_seconds: int = 10
) -> None:
    """Write each batch's `line_text` to a JSONL usage file, with modification times `interval_seconds` apart."""
    folder.mkdir(exist_ok=True)
    for i, rows in enumerate(batches):
        file = folder / f"usage_{i}.jsonl"
        file.write_text("".join(row["line_text"] + "\n" for row in rows))
        os.utime(file, (0, 1_750_000_000 + i * interval_seconds))
