"""Row hashing and bucketing expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    sha2,
    xxhash64,
)

from meterlake.functions import ColumnOrName

# Null sentinel and field separator used to serialize a record for hashing.
NULL_SENTINEL = "∅"
SEPARATOR = "||"

# At least one decimal place, and as many more as a double needs. A plain cast would format 0.00095 as 9.5E-4.
_PLAIN_DOUBLE_FORMAT = "0.0" + "#" * 339


def record_hash(schema: Mapping[str, str]) -> Column:
    """Return the SHA-256 hex digest of the columns in `schema` (a name-to-type mapping), in order."""
    fields = [
        coalesce(_cast_to_string(name, data_type), lit(NULL_SENTINEL))
        for name, data_type in schema.items()
    ]
    return sha2(concat_ws(SEPARATOR, *fields), 256)


def hash_bucket(num_buckets: int | Column, *columns: ColumnOrName) -> Column:
    """Hash the columns to a deterministic bucket number from 0 to `num_buckets` - 1."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def _cast_to_string(name: str, data_type: str) -> Column:
    if data_type == "double":
        return call_function("format_number", col(name), lit(_PLAIN_DOUBLE_FORMAT))
    return col(name).cast("string")
