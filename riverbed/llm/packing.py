"""Packing documents into training sequences so that neighbours are alike.

Every document becomes a hashed bag-of-tokens vector, projected to three
dimensions. Sorting by the position of that point on a Hilbert curve brings
similar documents together, and the sorted stream of ids is cut into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.shards import with_shard_start
from riverbed.llm.tokens import TokenEncoder, binary_rows, text_chunks
from riverbed.session import work_path

DIMENSIONS, BITS = 3, 16
FEATURES = 256


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``points``, integers below ``2 ** bits``."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(n):
            inside = (x[i] >> b) & 1 == 1
            swapped = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inside, x[0] ^ low, x[0] ^ swapped)
            if i:
                x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flips ^= np.where((x[n - 1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b) & 1
    return key


def curve_positions(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hilbert key of each document, from its ids; an empty document lies at the centre."""
    docs = len(starts) - 1
    feature = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)
    cell = np.repeat(np.arange(docs) * FEATURES, np.diff(starts)) + feature
    vectors = np.sqrt(np.bincount(cell, minlength=docs * FEATURES).reshape(docs, FEATURES))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    axes = np.linalg.qr(np.random.default_rng(7).normal(size=(FEATURES, DIMENSIONS)))[0]
    return hilbert_key(((vectors @ axes + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))


def sequence_cuts(start: int, end: int, total: int, size: int) -> list[tuple[int, int]]:
    """(sequence, first position) of the sequences that overlap ``start .. end``.

    Full sequences hold ``size`` ids. What is left after the last full one is cut
    into powers of two, largest first, so no sequence needs padding.
    """
    full, rest = divmod(total, size)
    cuts = [(i, i * size) for i in range(start // size, min(full, -(-end // size)))]
    if end > full * size:
        at, number = full * size, full
        for bit in range(rest.bit_length() - 1, -1, -1):
            if rest >> bit & 1:
                if at < end and at + (1 << bit) > start:
                    cuts.append((number, at))
                at, number = at + (1 << bit), number + 1
    return cuts


PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids binary"""


def pack(docs: DataFrame, tokenizer: str, sequence_tokens: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack ``doc_id, text`` into sequences; one row per piece of a document.

    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's. ``ids`` are little-endian unsigned 32-bit integers. A null text is
    an empty document of one ``end_id``; repeated rows are packed each; equal
    documents lie side by side in ``doc_id`` order (null first); an empty table
    gives no pieces; other columns are ignored.
    """
    spark = docs.sparkSession

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.of(tokenizer)
        for chunk in text_chunks(batches):
            ids, starts = encoder.encode(chunk["text"], end_id)
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"], pa.array(curve_positions(ids, starts)), pa.array(np.diff(starts)), binary_rows(ids, starts)],
                names=["doc_id", "curve", "n_tokens", "ids"])
        encoder.forget_words()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            lengths = batch["n_tokens"].to_numpy()
            ends = written + np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(lengths), shard, np.int32)), pa.array(ends - lengths), *batch.columns],
                names=["shard", "start_in_shard", *batch.schema.names])
            written = int(ends[-1]) if len(ends) else written

    id_type = TokenEncoder.of(tokenizer).id_type

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "ids"):
            rows = []
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], id_type).astype("<u4")
                begin, n = row["shard_start"] + row["start_in_shard"], row["n_tokens"]
                cuts = sequence_cuts(begin, begin + n, row["all_tokens"], sequence_tokens)
                for (number, first), (_, after) in zip(cuts, [*cuts[1:], (0, begin + n)], strict=True):
                    a, b = max(begin, first) - begin, after - begin
                    rows.append({"doc_id": row["doc_id"], "start": a, "length": b - a, "doc_tokens": n, "sequence_id": number,
                                 "offset": begin + a - first, "ids": ids[a:b].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=PIECE_ARROW)

    # Both tables are written because sorting by range reads its input twice and
    # the sequences can be numbered only once every shard's length is known.
    stored = "doc_id bigint, curve bigint, n_tokens bigint, ids binary"
    tokens, order = work_path(spark, "packing-tokens"), work_path(spark, "packing-order")
    (docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encoded, stored)
     .write.option("compression", "zstd").parquet(tokens))
    (spark.read.parquet(tokens).repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
     .mapInArrow(placed, f"shard int, start_in_shard bigint, {stored}")
     .write.option("compression", "zstd").parquet(order))
    return with_shard_start(spark.read.parquet(order)).mapInArrow(pieces, PIECE_SCHEMA)


PIECE_ARROW = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
                        + [("ids", pa.binary())])
