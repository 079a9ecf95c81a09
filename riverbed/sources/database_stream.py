"""New rows of a database table as a stream.

The offset of the stream is the highest id read, which Spark keeps in the query's
checkpoint, so a restarted query goes on where the last one stopped. Executors read
ranges of ids side by side. Any Python database driver that follows DB-API 2.0 will do.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

FETCHED_ROWS = 10_000


@dataclass
class IdRange(InputPartition):
    """Ids above ``after``, up to and including ``last``."""

    after: int | None
    last: int


def id_ranges(after: int | None, last: int, first: int, parts: int) -> list[IdRange]:
    """The ids above ``after`` up to ``last``, of which ``first`` is the lowest, in at most ``parts`` ranges."""
    step = -(-(last - first + 1) // parts)
    ends = list(range(first + step - 1, last, step)) + [last]
    return [IdRange(a, b) for a, b in zip([after, *ends], ends)]


class NewRowsReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.driver, self.table, self.id = options["driver"], options["table"], options["id"]
        self.connect = json.loads(options["connect"])
        self.parts, self.columns = int(options.get("partitions", "8")), schema.names

    def _rows(self, query: str) -> Iterator[tuple]:
        with closing(importlib.import_module(self.driver).connect(**self.connect)) as connection, closing(connection.cursor()) as cursor:
            cursor.execute(query)
            while rows := cursor.fetchmany(FETCHED_ROWS):
                yield from rows

    def _within(self, after: int | None, last: int) -> str:
        """The condition on ids, which are numbers by type, so they can stand in the query."""
        return f"{self.id} <= {int(last)}" + ("" if after is None else f" AND {self.id} > {int(after)}")

    def initialOffset(self) -> dict:
        return {"id": None}

    def latestOffset(self) -> dict:
        return {"id": next(self._rows(f"SELECT MAX({self.id}) FROM {self.table}"))[0]}

    def partitions(self, start: dict, end: dict) -> list[IdRange]:
        if end["id"] is None or end["id"] == start["id"]:
            return []
        first = next(self._rows(f"SELECT MIN({self.id}) FROM {self.table} WHERE {self._within(start['id'], end['id'])}"))[0]
        return [] if first is None else id_ranges(start["id"], end["id"], first, self.parts)

    def read(self, partition: IdRange) -> Iterator[tuple]:
        yield from self._rows(f"SELECT {', '.join(self.columns)} FROM {self.table} WHERE {self._within(partition.after, partition.last)}")


class NewRows(DataSource):
    """``format("new_rows")``; see :func:`new_rows_stream`."""

    @classmethod
    def name(cls) -> str:
        return "new_rows"

    def streamReader(self, schema: StructType) -> NewRowsReader:
        return NewRowsReader(self.options, schema)


def new_rows_stream(spark: SparkSession, driver: str, connect: dict, table: str, schema: str, id_col: str = "id", partitions: int = 8) -> DataFrame:
    """Rows of ``table`` in order of arrival, as an unbounded table of ``schema``.

    ``id_col`` must hold integers that only rise; updated and deleted rows aren't seen
    again. ``driver`` names a DB-API module that the executors have, and ``connect``
    holds the arguments of its ``connect`` function.
    """
    spark.dataSource.register(NewRows)
    return (spark.readStream.format("new_rows").schema(schema).option("driver", driver).option("connect", json.dumps(connect))
            .option("table", table).option("id", id_col).option("partitions", partitions).load())
