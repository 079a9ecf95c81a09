"""Payload columns: JSON, delimited text and their encodings.

Decoding is schema-first: only declared fields are read, field names match
case-sensitively, a field of the wrong type is null while the others are kept,
and a value that is not valid UTF-8 JSON decodes to all nulls. Nothing here is a
codec of our own; Spark's JSON and CSV readers do the parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_json(value, schema: str | StructType) -> Column:
    """A struct of the declared fields of a JSON payload (bytes or text).

    Values that are not valid UTF-8 decode to null, like malformed JSON: anything
    but one JSON object, single quotes, or a bare ``NaN`` or ``Infinity``. The
    payload is read as the only element of an array, because the parser would
    otherwise stop after the first object and ignore what follows.
    """
    fields = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    text = _c(value).cast("string")
    only = F.from_json(F.concat(F.lit("["), F.when(F.is_valid_utf8(text), text), F.lit("]")), ArrayType(fields), STRICT_JSON)
    return F.when(F.size(only) == 1, F.try_element_at(only, F.lit(1)))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_type(value, field: str) -> Column:
    """The type of a top-level field of a JSON payload (``STRING``, ``OBJECT<...>``, ...).

    Null if the payload is malformed or lacks the field."""
    text = _c(value).cast("string")
    parsed = F.try_parse_json(F.when(F.is_valid_utf8(text), text))
    return F.schema_of_variant(F.try_variant_get(parsed, f"$.{field}", "variant"))


def parse_once(parsed: Column) -> Column:
    """``parsed`` marked so that the optimizer evaluates it exactly once.

    Catalyst pushes filters on parsed fields (including the not-null filters
    it infers from inner joins) through the projection that parses, which
    copies the parse into the filter: the payload is then parsed twice, and
    the copy runs before any repartition that was meant to spread the work.
    A projection holding a nondeterministic expression is never pushed
    through, so the parse is gated on the always-true, nondeterministic
    ``spark_partition_id() >= 0`` (a comparison on ``rand()`` is folded away by
    the optimizer and would not hold)."""
    return F.when(F.spark_partition_id() >= F.lit(0), parsed)


def is_json_object(value) -> Column:
    """True when :func:`decode_json` reads the payload: valid UTF-8 holding one JSON object and nothing else."""
    return decode_json(value, "any string").isNotNull()


def decode_delimited(value, schema: str, sep: str = ",") -> Column:
    """Positional fields of a delimited payload, typed by ``schema``.

    A missing field is null, extra fields are ignored and a field that does not
    convert to its type is null. A value that is not valid UTF-8 is malformed
    and gives all nulls.
    """
    st = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    text = _c(value).cast("string")
    parts = F.split(F.when(F.is_valid_utf8(text), text), sep, -1)
    fields = [_typed(F.try_element_at(parts, F.lit(i)), f.dataType).alias(f.name)
              for i, f in enumerate(st.fields, start=1)]
    return F.struct(*fields)


def _typed(raw: Column, dtype) -> Column:
    if dtype.typeName() == "string":
        return raw
    return raw.try_cast(dtype)


def encode_json(*cols) -> Column:
    """The given columns (or all, with ``'*'``) as one JSON object text.

    Null fields are omitted, as Spark's JSON writer does.
    """
    return F.to_json(F.struct(*cols))


def with_json_fields(df, schema: str, keep: list, value: str = "value",
                     rename: dict[str, str] | None = None):
    """``keep`` columns plus the declared fields of the JSON payload.

    The payload is parsed once into a struct in one projection and expanded in
    the next; extracting fields straight from ``from_json`` would parse the
    payload once per field, and :func:`parse_once` keeps filters on the fields
    from copying the parse."""
    rename = rename or {}
    st = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = df.select(*keep, parse_once(decode_json(value, st)).alias("_json"))
    kept = [F.col(f"`{c}`") for c in parsed.columns if c != "_json"]
    return parsed.select(*kept, *[F.col(f"_json.`{f.name}`").alias(rename.get(f.name, f.name))
                                  for f in st.fields])


def drop_malformed(df, schema: str, required: list[str], value: str = "value",
                   keep: list | None = None, counted: Observation | str | None = None):
    """Rows whose payload parses as a JSON object with every ``required`` field
    non-null, with the declared fields as columns; other rows are skipped
    without failing the job.

    ``counted`` collects in the same pass how many rows were ``kept``,
    ``malformed`` and ``incomplete`` (an object without a required field). In batch,
    pass an ``Observation`` and read it after an action; on a stream, a name under
    which each micro-batch's progress reports them."""
    parsed = df.select(*(keep or []), parse_once(decode_json(value, schema)).alias("_json"))
    complete = F.col("_json").isNotNull()
    for r in required:
        complete = complete & F.col(f"_json.`{r}`").isNotNull()
    if counted is not None:
        parsed = parsed.observe(counted, F.count_if(complete).alias("kept"), F.count_if(F.col("_json").isNull()).alias("malformed"),
                                F.count_if(F.col("_json").isNotNull() & ~complete).alias("incomplete"))
    kept = [F.col(f"`{c}`") for c in parsed.columns if c != "_json"]
    return parsed.where(complete).select(*kept, "_json.*")


def decode_json_lenient(value, schema: str | StructType) -> Column:
    """A struct of the declared fields, matched case-insensitively, with
    values sent as text or as whole numbers with a zero fraction accepted.

    The strict :func:`decode_json` is the default for the applications; this
    path reads producers that fold field names or quote numbers. The payload is
    read as a map of field text, keys are lower-cased, and each declared field
    is converted with ``try_cast`` (integers go through a decimal so ``1987.0``
    reads as 1987 while ``1987.5`` stays null).
    """
    st = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    text = _c(value).cast("string")
    fields = F.transform_keys(
        F.when(F.is_valid_utf8(text), F.from_json(text, "map<string,string>")),
        lambda k, v: F.lower(k))
    out = []
    for f in st.fields:
        raw = F.try_element_at(fields, F.lit(f.name.lower()))
        kind = f.dataType.typeName()
        if kind == "string":
            typed = raw
        elif kind in ("integer", "long", "short", "byte"):
            dec = raw.try_cast("decimal(38,6)")
            typed = F.when(dec == F.floor(dec), dec.try_cast(f.dataType))
        else:
            typed = raw.try_cast(f.dataType)
        out.append(typed.alias(f.name))
    return F.struct(*out)
