"""UTF-8 CSV exports with a header row, for users and external tools. Exports round-trip without data loss."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType, StructType

from meterlake.functions import ColumnOrName
from meterlake.storage.location import Location

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_csv(
    df: DataFrame, folder: Location, name: str, order_by: Sequence[ColumnOrName] = ()
) -> Location:
    """Write a CSV export to `folder / name`, overwriting any previous export. Nested columns are serialized as JSON.

    With `order_by`, the output is range-partitioned, so rows are sorted within and across files.
    """
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    flat_df = df.withColumns({column: to_json(column) for column in nested_columns})
    export = folder / name
    export.claim()
    (flat_df.orderBy(*order_by) if order_by else flat_df).write.mode(
        "overwrite"
    ).options(**_CSV_OPTIONS).csv(export.path)
    return export


def read_csv(
    export: Location, schema: StructType | str | None = None, infer_types: bool = False
) -> DataFrame:
    """Read a CSV export. Without a schema, columns are named from the header and are strings unless `infer_types`."""
    # Nulls are written as empty fields and empty strings as "". By default both are read as null; setting `nullValue`
    # to a sentinel that never occurs in the data keeps them distinct.
    reader = export.spark.read.options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return (
        reader.schema(schema) if schema else reader.option("inferSchema", infer_types)
    ).csv(export.path)
