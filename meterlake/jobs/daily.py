"""Daily batch job that loads new CSV files and publishes the revenue and support marts."""

from __future__ import annotations

from functools import partial

from meterlake import catalog
from meterlake.jobs import marts, masters, serving, snapshots
from meterlake.lake import Lake
from meterlake.operators.joins import semi_join, anti_join
from meterlake.plans import customers
from meterlake.session import run_concurrently
from meterlake.sources import schemas, text_files
from meterlake.storage.location import Location
from meterlake.storage.scratch import intermediates

STAGE = "daily_batch"


@intermediates()
def run(lake: Lake, landing_dir: Location) -> list[str]:
    """Load CSV files not yet in the lake's manifest, refresh downstream tables, and return the new file names.

    Snapshots are fully overwritten, so a new part file is loaded together with that snapshot's earlier parts. The
    manifest is updated last, so an interrupted run is completed by the next one. A run with no new files is a no-op.
    """
    manifest = lake[catalog.LOADED_FILES]
    manifest.create()
    with lake.log.step(STAGE, manifest.spec.name) as step:
        landed_files = text_files.list_csv_files(landing_dir)
        pending_files = anti_join(landed_files, manifest.read(), ["source_file"])
        new_files = sorted(row.source_file for row in pending_files.collect())
        step.rows_in = step.rows_out = len(new_files)
        if new_files:
            parts = semi_join(
                landed_files, pending_files, ["source_name", "ingest_date"]
            ).collect()
            snapshots.ingest_csv_lines(
                lake,
                text_files.read_csv_lines(
                    landing_dir, [part.source_file for part in parts]
                ),
            )
            run_concurrently(
                lake.spark,
                [
                    partial(_update_masters_and_revenue, lake),
                    partial(update_support, lake),
                ],
            )
            manifest.append(text_files.checksum_folder(landing_dir, new_files))
    return new_files


def update_revenue(lake: Lake) -> None:
    """Build the revenue mart and publish it if serving is enabled."""
    marts.build_revenue(lake)
    if lake.settings.serving:
        serving.replace(lake, catalog.SERVING_REVENUE, lake[catalog.REVENUE].read())


def update_support(lake: Lake) -> None:
    """Build the ticket fact table and mart, and publish recent ticket counts by severity if serving is enabled."""
    masters.load_tickets(lake, snapshots.stored_snapshots(lake, schemas.TICKETS))
    marts.build_daily_tickets(lake)
    if lake.settings.serving:
        serving.replace(
            lake,
            catalog.SERVING_TICKETS,
            customers.ticket_trend(lake[catalog.FACT_TICKETS].read()),
        )


def _update_masters_and_revenue(lake: Lake) -> None:
    masters.load_masters(lake, partial(snapshots.stored_snapshots, lake))
    update_revenue(lake)
