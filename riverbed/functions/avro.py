"""Avro payloads through Spark's own Avro functions.

They need the ``spark-avro`` package on the classpath; without it the calls
fail when the plan is analysed. Values framed by a schema registry carry a
five-byte prefix (magic byte and schema id) that :func:`strip_registry_frame`
removes before decoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_registry_frame(value) -> Column:
    """The Avro body of a registry-framed value (bytes after the first five)."""
    return F.substring(_c(value), 6, 2_147_483_647)


def decode_avro(value, schema_json: str, framed: bool = False) -> Column:
    """A struct decoded from Avro bytes with the writer schema ``schema_json``."""
    from pyspark.sql.avro.functions import from_avro
    body = strip_registry_frame(value) if framed else _c(value)
    return from_avro(body, schema_json, {"mode": "PERMISSIVE"})


def encode_avro(struct_col, schema_json: str | None = None) -> Column:
    """Avro bytes of a struct column (optionally with an explicit schema)."""
    from pyspark.sql.avro.functions import to_avro
    return to_avro(_c(struct_col), schema_json) if schema_json else to_avro(_c(struct_col))


def avro_available(spark) -> bool:
    """Whether the Avro functions can run in this session."""
    try:
        spark.range(1).select(encode_avro(F.struct(F.lit(1).alias("x")))).collect()
        return True
    except Exception:
        return False
