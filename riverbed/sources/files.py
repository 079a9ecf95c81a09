"""Delimited files, text lines and JSON-lines archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.time import parse_event_time


def csv_scan(spark: SparkSession, path: str, schema=None, sep: str = ",",
             header: bool = True, encoding: str = "UTF-8",
             trim_columns: list[str] | None = None) -> DataFrame:
    """Read delimited files, e.g. ``;``-separated ISO-8859-1 exports.

    With ``schema`` every column is typed on read (no inference pass over the
    data); without it every column is text. Empty fields read as null.
    ``trim_columns`` strips leading and trailing spaces from those columns.
    """
    reader = (spark.read.option("sep", sep).option("header", header)
              .option("encoding", encoding).option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    for c in trim_columns or []:
        df = df.withColumn(c, F.trim(F.col(c)))
    return df


def csv_sink(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8",
             mode: str = "overwrite", keep_padding: bool = False) -> None:
    """Write CSV files with a header line.

    Spark's CSV writer strips leading and trailing blanks by default;
    ``keep_padding`` writes values exactly as they are.
    """
    (df.write.mode(mode).option("header", True).option("sep", sep)
       .option("encoding", encoding)
       .option("ignoreLeadingWhiteSpace", not keep_padding)
       .option("ignoreTrailingWhiteSpace", not keep_padding)
       .csv(path))


def text_lines(spark: SparkSession, path: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as a ``value`` column, batch or streaming.

    The socket source of demos is a single-connection toy; a folder of files
    (or a topic) is the scalable way to feed lines to a stream.
    """
    if streaming:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(path)
    return spark.read.text(path)


def json_events(lines: DataFrame, id_field: str = "id", time_field: str = "createdAt",
                fmt: str = "MMM d, yyyy h:mm:ss a", line_col: str = "value") -> DataFrame:
    """JSON lines -> id (text), event time in epoch milliseconds and the raw line.

    Lines without a parsable time field are dropped; a missing id is null.
    Field names are parameters, and times are read in UTC.
    """
    line = F.col(line_col)
    parsed = F.from_json(line, f"`{id_field}` string, `{time_field}` string")
    return (lines.withColumn("_p", parsed)
                 .withColumn("id", F.col("_p").getField(id_field))
                 .withColumn("event_ms", parse_event_time(F.col("_p").getField(time_field), fmt))
                 .where(F.col("event_ms").isNotNull())
                 .drop("_p"))


def json_events_scan(spark: SparkSession, path: str, id_field: str = "id",
                     time_field: str = "createdAt",
                     fmt: str = "MMM d, yyyy h:mm:ss a") -> DataFrame:
    """Read an archive of JSON lines from text files with :func:`json_events`."""
    return json_events(spark.read.text(path), id_field, time_field, fmt).withColumnRenamed(
        "value", "line")
