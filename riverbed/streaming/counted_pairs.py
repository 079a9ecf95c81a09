"""Join of two streams that keeps every copy on both sides, with counts as state.

Per key and side, the state maps each distinct record to the number of its copies.
A new record is paired with what the other side has brought so far, so every pair
is found once, whichever record comes first. State grows with distinct records; a
profile published with every message of its author is one entry.

Records travel as JSON text, so the processor does not depend on their columns. The
state store must be RocksDB, as :func:`riverbed.session.build_session` sets it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

PAIR_SCHEMA = "left string, right string, copies bigint"

# Pairs handed over at once.
PAIR_BLOCK = 10_000

# Microseconds survive the way through JSON.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class PairCounter(StatefulProcessor):
    """Emits each new pair of distinct records of a key, with the number of its copies."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = [handle.getMapState(side, "record string", "copies bigint") for side in ("left", "right")]

    def _pairs(self, side: int, new: dict[str, int]) -> Iterator[pd.DataFrame]:
        block = []
        for (other,), (times,) in self.seen[1 - side].iterator():
            for record, copies in new.items():
                block.append((record, other, copies * times) if side == 0 else (other, record, copies * times))
                if len(block) == PAIR_BLOCK:
                    yield pd.DataFrame(block, columns=["left", "right", "copies"])
                    block = []
        if block:
            yield pd.DataFrame(block, columns=["left", "right", "copies"])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for side in (0, 1):
                new = batch.loc[batch["side"] == side, "record"].value_counts().to_dict()
                if not new:
                    continue
                yield from self._pairs(side, new)
                for record, copies in new.items():
                    before = self.seen[side].getValue((record,))
                    self.seen[side].updateValue((record,), (copies + (before[0] if before else 0),))

    def close(self) -> None:
        pass


def counted_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of two streams with equal keys, side by side, and in ``_copies`` how often each pair occurs.

    A pair whose records come again is emitted again, with the number of the new
    copies. Rows with a null key have no pair. All new records of one key in a
    micro-batch go to one task."""

    def records(df: DataFrame, key: str, side: int) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(
            F.col(key).alias("key"), F.lit(side).alias("side"), F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("record"))

    pairs = (records(left, left_key, 0).unionAll(records(right, right_key, 1)).groupBy("key")
             .transformWithStateInPandas(PairCounter(), PAIR_SCHEMA, "Append", "None"))
    return pairs.select(F.from_json("left", left.schema, JSON_OPTIONS).alias("l"), F.from_json("right", right.schema, JSON_OPTIONS).alias("r"),
                        F.col("copies").alias("_copies")).select("l.*", "r.*", "_copies")
