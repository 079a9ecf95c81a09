"""Event-time as-of join on a stream, with per-key state.

Events and table changes of one key are buffered in state until the
watermark passes them; then they are replayed in event-time order (time,
changes before events on equal times, then offset), each event taking the
newest change applied so far. Later changes never revise an emitted event,
and the answer does not depend on arrival order as long as rows are no later
than the watermark delay. State per key is the newest applied change plus the
rows not yet passed by the watermark; a row that arrives already behind the
watermark is applied at once.

The micro-batch that carries a hot key still hands that key's new rows to
one task, so the work per task is bounded by the trigger size. On a finite
input the newest rows wait for a watermark that never comes; end such input
with a far-future row (see :func:`flush_row`).

Payloads travel as JSON text (``ev`` for events, ``ch`` for changes), so the
processor is independent of the schemas on either side. The state store must
be RocksDB (``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``,
as :func:`riverbed.session.build_session` does), which also keeps large state
off the JVM heap.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

UNIFIED_SCHEMA = ("key string, ts_ms bigint, side int, ord bigint, ev string, ch string, "
                  "deleted boolean")
OUTPUT_SCHEMA = "key string, ts_ms bigint, ord bigint, ev string, ch string"
_LATEST_SCHEMA = "ts_ms bigint, ord bigint, ch string, deleted boolean"
_PENDING_SCHEMA = "ts_ms bigint, side int, ord bigint, ev string, ch string, deleted boolean"


class AsOfProcessor(StatefulProcessor):
    """Replays a key's buffered rows in event-time order once the watermark
    has passed them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.latest = handle.getValueState("latest", _LATEST_SCHEMA)
        self.pending = handle.getListState("pending", _PENDING_SCHEMA)

    def _replay(self, key, rows: list[tuple], watermark: int) -> Iterator[pd.DataFrame]:
        rows.sort(key=lambda r: (r[0], r[1], r[2]))
        due = [r for r in rows if r[0] <= watermark]
        later = [r for r in rows if r[0] > watermark]
        current = self.latest.get() if self.latest.exists() else None
        out = []
        for ts, side, order, ev, ch, deleted in due:
            if side == 0:
                if current is None or (ts, order) >= (current[0], current[1]):
                    current = (ts, order, ch, bool(deleted))
            else:
                live = current is not None and not current[3]
                out.append((key[0], ts, order, ev, current[2] if live else None))
        if current is not None:
            self.latest.update(current)
        self.pending.clear()
        if later:
            self.pending.put(later)
            self.handle.registerTimer(min(r[0] for r in later))
        if out:
            yield pd.DataFrame(out, columns=["key", "ts_ms", "ord", "ev", "ch"])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        buffered = list(self.pending.get()) if self.pending.exists() else []
        for pdf in rows:
            buffered.extend(pdf[["ts_ms", "side", "ord", "ev", "ch", "deleted"]]
                            .itertuples(index=False, name=None))
        yield from self._replay(key, buffered, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        buffered = list(self.pending.get()) if self.pending.exists() else []
        yield from self._replay(key, buffered, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def unify(events: DataFrame, changes: DataFrame, key: str, event_time: str,
          change_time: str, event_order: str, change_order: str,
          deleted: str | None = None) -> DataFrame:
    """Events and changes as one stream of :data:`UNIFIED_SCHEMA` rows with a
    ``ts`` event-time column (events and change payloads as JSON text)."""
    ev_cols = list(events.columns)
    ch_cols = [c for c in changes.columns if c not in (key, change_time, change_order, deleted)]
    e = events.select(F.col(key).cast("string").alias("key"), F.col(event_time).alias("ts"),
                      F.lit(1).alias("side"), F.col(event_order).cast("bigint").alias("ord"),
                      F.to_json(F.struct(*ev_cols)).alias("ev"),
                      F.lit(None).cast("string").alias("ch"), F.lit(False).alias("deleted"))
    flag = F.coalesce(F.col(deleted), F.lit(False)) if deleted else F.lit(False)
    c = changes.where(F.col(key).isNotNull()).select(
        F.col(key).cast("string").alias("key"), F.col(change_time).alias("ts"), F.lit(0).alias("side"),
        F.col(change_order).cast("bigint").alias("ord"), F.lit(None).cast("string").alias("ev"),
        F.to_json(F.struct(*ch_cols)).alias("ch"), flag.alias("deleted"))
    return e.unionByName(c).withColumn("ts_ms", F.unix_millis("ts"))


def stateful_asof(unified: DataFrame, delay: str) -> DataFrame:
    """Run :class:`AsOfProcessor` over a unified stream with a watermark of
    ``delay``; returns (key, ts_ms, ord, ev, ch) rows in append mode."""
    return (unified.withWatermark("ts", delay)
                   .groupBy("key")
                   .transformWithStateInPandas(AsOfProcessor(), OUTPUT_SCHEMA, "Append",
                                               "EventTime"))


def flush_row(spark, far_future: str = "2200-01-01 00:00:00") -> DataFrame:
    """A single far-future change row that advances the watermark past every
    real row when appended to a finite input."""
    return spark.createDataFrame(
        [("\u0000flush", None, 0, 0, None, None, False)],
        "key string, ts timestamp, side int, ord bigint, ev string, ch string, deleted boolean"
    ).withColumn("ts", F.to_timestamp(F.lit(far_future))).withColumn("ts_ms", F.unix_millis("ts"))
