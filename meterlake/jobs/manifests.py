"""Checksum manifests for detecting changes to landed files, which must be immutable."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.operators.checksums import checksum_files, compare_checksums
from meterlake.sources.text_files import checksum_folder
from meterlake.storage.csv_export import read_csv, write_csv
from meterlake.storage.location import Location

EXPORT_NAME = "file_manifest"


def write_manifest(files: DataFrame | Location, output_dir: Location) -> Location:
    """Write a checksum manifest for `files` (a DataFrame of lines or a directory) and return its location."""
    return write_csv(_compute_checksums(files), output_dir, EXPORT_NAME)


def verify(files: DataFrame | Location, manifest: Location) -> DataFrame:
    """Compare files against a stored manifest and report each as ok, changed, missing or new."""
    return compare_checksums(read_csv(manifest), _compute_checksums(files))


def _compute_checksums(files: DataFrame | Location) -> DataFrame:
    return (
        checksum_folder(files) if isinstance(files, Location) else checksum_files(files)
    )
