"""Removal of byte strings that an earlier document already holds.

This sorts suffixes the induced way, with Spark's sorter, which spills to disk,
as the external queue. Only some suffixes are sorted directly: in every window of
50 bytes the 16 bytes with the smallest hash mark one, so equal windows mark the
same place. The suffixes that begin before a mark follow from the sorted ones and
the bytes in front of them, one byte at a time; how long a prefix two neighbours
share is carried along and tells which windows are equal.

Texts stay in bucketed chunks that are never shuffled again. What travels is a
short hash per mark, then the surroundings of marks that occur more than once.
Equal surroundings within a chunk travel once. Marks that occur very often are
replaced by the windows around them, so that no task has to hold all their
surroundings.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.tokens import text_chunks
from riverbed.session import work_path

MARK = 16
CHUNK = 2 << 20

# Surroundings compared at once, in rows.
SORTED_ROWS = 200_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _hashed(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``MARK`` bytes from every position."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    h = (words[:-8] * _A) ^ ((words[8:] + _A) * _B)
    return (h ^ (h >> np.uint64(31))) * _A


def marks(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Position, hash, first and last window of every mark in texts that lie one after another.

    A window is named by where it starts; windows across the end of a text don't count.
    """
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none.astype(np.uint64), none, none
    full = _hashed(data)
    low, at = (full >> np.uint64(32)).astype(np.uint32), np.arange(len(full), dtype=np.int32)
    span, reach = length - MARK + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        right = low[step:] < low[:-step]
        low, at = np.minimum(low[step:], low[:-step]), np.where(right, at[step:], at[:-step])
        reach += step
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip([0, *ends[:-1]], ends) if b - a >= length] or [none])
    at = at[starts]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(starts) != 1)])) if len(starts) else none
    last = np.concatenate([new[1:], [len(starts)]])[:len(new)] - 1
    return at[new].astype(np.int64), full[at[new]], starts[new], starts[last]


def _columns(text: np.ndarray, width: int) -> list[np.ndarray]:
    """Rows of bytes as big-endian numbers, so that comparing them compares the bytes."""
    padded = np.zeros((len(text), -(-width // 8) * 8), np.uint8)
    padded[:, :width] = text
    return list(padded.view(">u8").astype(np.uint64).T)


def repeated_windows(mark: np.ndarray, doc: np.ndarray, before: np.ndarray, windows: np.ndarray, text: np.ndarray,
                     offsets: np.ndarray, length: int) -> np.ndarray:
    """For surroundings of marks, the windows that a smaller ``doc`` holds too, as bits from the first window on.

    Each surrounding has ``windows`` windows, the first of which begins ``before``
    bytes ahead of the mark.
    """
    n, most = len(mark), length - MARK
    size = np.diff(offsets)
    padded = np.concatenate([text, np.zeros(length + most, np.uint8)])
    place = offsets[:-1] + before
    after = padded[place[:, None] + np.arange(length)]
    after[np.arange(length) >= (size - before)[:, None]] = 0
    order = np.lexsort((*_columns(after, length)[::-1], mark))
    same = after[order[1:]] == after[order[:-1]]
    shared = np.where(same.all(axis=1), length, same.argmin(axis=1))
    shared[mark[order[1:]] != mark[order[:-1]]] = -1
    found, group = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for ahead in range(most + 1):
        if ahead:  # one byte further ahead: what was equal stays so only if that byte is equal
            there = before >= ahead
            byte = np.where(there, padded[np.where(there, place - ahead, 0)], 0)
            group = np.unique(group * 256 + byte, return_inverse=True)[1]
        number = before - ahead
        active = (number >= 0) & (number < windows)
        if not active.any():
            continue
        alike = np.empty(n, np.int64)
        alike[order] = np.concatenate([[0], np.cumsum(shared < length - ahead)])
        rows = np.flatnonzero(active)
        key = alike[rows] * (n + 1) + group[rows]
        by = np.lexsort((doc[rows], key))
        key, rows = key[by], rows[by]
        first = np.concatenate([[True], key[1:] != key[:-1]])
        smallest = doc[rows][np.flatnonzero(first)[np.cumsum(first) - 1]]
        later = rows[doc[rows] > smallest]
        found[later] |= np.uint64(1) << number[later].astype(np.uint64)
    return found


def distinct_surroundings(data: np.ndarray, ids: np.ndarray, ends: np.ndarray, found: tuple[np.ndarray, ...], often: np.ndarray,
                          length: int) -> tuple[dict[tuple[int, int, bytes], tuple[int, list[bytes]]], bytes, np.ndarray]:
    """Surroundings to compare with other chunks, and the windows known to be repeated from this chunk alone.

    ``found`` is what ``marks`` gives. The surroundings, keyed by mark, bytes ahead
    of it and text, have the smallest document that holds them and their places in
    it; the same text in a later document is repeated as a whole. A mark that is
    ``often`` there is replaced by each of its windows, with the window's hash as mark.
    """
    from xxhash import xxh3_64_intdigest

    at, h, first, final = found
    doc = ids[np.searchsorted(ends, first, side="right")]
    by = np.argsort(doc, kind="stable")  # the smallest document comes first
    whole, places, split = data.tobytes(), {}, {}
    known_at, known = [], []

    def placed(into: dict, key: tuple, doc: int, position: bytes, windows: int) -> None:
        smallest, own = into.setdefault(key, (doc, []))
        if smallest == doc:
            own.append(position)
        else:
            known_at.append(position)
            known.append(windows)

    position = first[by].astype("<i4").tobytes()
    rows = zip(h.view(np.int64)[by].tolist(), doc[by].tolist(), (at - first)[by].tolist(), first[by].tolist(), final[by].tolist(), often[by].tolist())
    for i, (mark, owner, ahead, a, b, many) in enumerate(rows):
        placed(split if many else places, (mark, ahead, whole[a:b + length]), owner, position[4 * i:4 * i + 4], b - a + 1)
    for (_, _, text), (owner, own) in split.items():
        for k in range(len(text) - length + 1):
            window = text[k:k + length]
            key = (xxh3_64_intdigest(window) - (1 << 63), 0, window)
            for x in own:
                placed(places, key, owner, (int.from_bytes(x, "little") + k).to_bytes(4, "little"), 1)
    return places, b"".join(known_at), np.uint64(2**64 - 1) >> (64 - np.array(known, np.uint64))


def by_part(hashes: np.ndarray, parts: int) -> tuple[list[int], list[np.ndarray]]:
    """The parts that share out the ``hashes``, and where each one's hashes are, in order."""
    if not len(hashes):
        return [], []
    part = (hashes >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    there, begin = np.unique(part[order], return_index=True)
    return there.tolist(), np.split(order, begin[1:])


def without_repeats(docs: DataFrame, length: int = 50, often: int = 100_000) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``doc_id, text``.

    A byte goes if a string of ``length`` bytes around it also begins in a document
    with a smaller ``doc_id``. ``kept`` holds the remaining UTF-8 bytes. A null text
    is empty; rows without a ``doc_id`` count as the last document; rows that share
    one don't shorten each other; an empty table gives an empty result. A mark that
    occurs more than ``often`` times is compared window by window, over many tasks.
    """
    if not MARK < length <= MARK + 63:
        raise ValueError(f"length must be from {MARK + 1} to {MARK + 63}")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = np.iinfo(np.int64).max

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for chunk in text_chunks(batches, limit=CHUNK):
            text = pc.fill_null(chunk["text"], "")
            sizes = pc.binary_length(text).to_numpy(zero_copy_only=False).astype("<i8")
            ids = pc.fill_null(chunk["doc_id"], last).to_numpy(zero_copy_only=False).astype("<i8")
            yield pa.RecordBatch.from_pydict({"chunk": [number], "ids": [ids.tobytes()], "sizes": [sizes.tobytes()],
                                              "data": ["".join(text.to_pylist()).encode()]})
            number += 1

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name, kind, row=row, batch=batch: np.frombuffer(batch[name][row].as_buffer(), kind)
                yield batch, row, get("data", np.uint8), get("ids", "<i8"), np.cumsum(get("sizes", "<i8"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, data, _, ends in opened(batches):
            h = marks(data, ends, length)[1]
            there, own = by_part(h, parts)
            rest = h.astype("<u4")
            yield pa.RecordBatch.from_arrays([pa.array(there, pa.int32()), pa.array([batch["chunk"][row].as_py()] * len(there), pa.int64()),
                                              pa.array([rest[at].tobytes() for at in own], pa.binary())], names=["part", "chunk", "hashes"])

    def several(rows: pa.Table) -> pa.Table:
        every = [np.frombuffer(x, "<u4") for x in rows["hashes"].to_pylist()]
        _, where, count = np.unique(np.concatenate(every), return_inverse=True, return_counts=True)
        split = np.split(count[where], np.cumsum([len(x) for x in every])[:-1])
        return pa.table({"part": rows["part"], "chunk": rows["chunk"],
                         "several": pa.array([np.packbits([x > 1, x > often]).tobytes() for x in split], pa.binary())})

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, data, ids, ends in opened(batches):
            found = marks(data, ends, length)
            flags, places_of = np.zeros((2, len(found[1])), bool), dict(zip(*by_part(found[1], parts)))
            for answer in batch["answers"][row].as_py():
                own = places_of[answer["part"]]
                flags[:, own] = np.unpackbits(np.frombuffer(answer["several"], np.uint8), count=2 * len(own)).reshape(2, -1)
            repeated, many = flags
            places, known_at, known = distinct_surroundings(data, ids, ends, tuple(x[repeated] for x in found), many[repeated], length)
            number, rows = batch["chunk"][row].as_py(), iter(places.items())
            if len(known):
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((number, 0, number, known_at, 0, b"", known.tobytes()), TYPES)], names=SURROUNDING)
            while some := list(islice(rows, 10_000)):
                mark, ahead, text = zip(*(key for key, _ in some))
                doc, at = zip(*(value for _, value in some))
                columns = (mark, doc, [number] * len(some), [b"".join(x) for x in at], ahead, text, [None] * len(some))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, TYPES)], names=SURROUNDING)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            text = rows["text"].combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
            number = lambda name: rows[name].to_numpy()
            found = repeated_windows(number("mark"), number("doc"), number("before").astype(np.int64), np.diff(offsets) - length + 1,
                                     np.frombuffer(text.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0], length)
            hit = np.flatnonzero(found)
            hit = hit[np.argsort(number("chunk")[hit], kind="stable")]
            places = rows["at"].take(pa.array(hit)).to_pylist()
            times = np.array([len(p) // 4 for p in places], np.int64)
            at, bits, chunk = np.frombuffer(b"".join(places), "<i4"), np.repeat(found[hit], times), np.repeat(number("chunk")[hit], times)
            chunks, begin = np.unique(chunk, return_index=True)
            spans = list(zip(begin, [*begin[1:], len(chunk)]))
            return pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array([at[a:b].tobytes() for a, b in spans], pa.binary()),
                                               pa.array([bits[a:b].tobytes() for a, b in spans], pa.binary())], names=["chunk", "at", "found"])

        # Marks arrive in order, so all before the last one are complete.
        held, size = [], 0
        for batch in batches:
            known = batch["found"].is_valid()
            yield batch.filter(known).select(["chunk", "at", "found"])
            batch = batch.filter(pc.invert(known))
            held.append(batch)
            size += batch.num_rows
            if size >= SORTED_ROWS:
                rows = pa.Table.from_batches(held)
                mark = rows["mark"].to_numpy()
                done = int(np.searchsorted(mark, mark[-1]))
                if done:
                    yield answer(rows.slice(0, done))
                    held, size = rows.slice(done).combine_chunks().to_batches(), len(rows) - done
        if size:
            yield answer(pa.Table.from_batches(held))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, data, ids, ends in opened(batches):
            change = np.zeros(len(data) + 1, np.int32)
            for answer in batch["answers"][row].as_py() or []:
                at, found = np.frombuffer(answer["at"], "<i4"), np.frombuffer(answer["found"], "<u8")
                for k in range(length - MARK + 1):
                    begin = at[(found >> np.uint64(k)) & np.uint64(1) == 1] + k
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + length, -1)
            gone, rows = np.cumsum(change[:-1]) > 0, []
            for doc, a, b in zip(ids.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                own = gone[a:b]
                rows.append({"doc_id": None if doc == last else doc, "n_bytes": b - a, "n_removed": int(own.sum()),
                             "n_spans": int((own[1:] & ~own[:-1]).sum() + own[:1].sum()), "kept": data[a:b][~own].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([*((n, pa.int64()) for n in ("doc_id", "n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())]))

    # Bucketed by chunk, so that answers are joined to the texts without moving these.
    name = f"substring_chunks_{uuid.uuid4().hex}"
    (docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(chunked, "chunk bigint, ids binary, sizes binary, data binary")
     .write.bucketBy(parts, "chunk").option("compression", "zstd").option("path", work_path(spark, "substring-chunks")).saveAsTable(name))
    chunks = spark.table(name)
    several_schema = "part int, chunk bigint, several binary"
    answers = (chunks.mapInArrow(hashes, "part int, chunk bigint, hashes binary").groupBy("part").applyInArrow(several, several_schema)
               .groupBy("chunk").agg(F.collect_list(F.struct("part", "several")).alias("answers")))
    around = (chunks.join(answers, "chunk").mapInArrow(surroundings, "mark bigint, doc bigint, chunk bigint, at binary, before tinyint, text binary, found binary")
              .repartition(parts, "mark").sortWithinPartitions("mark"))
    gone = (around.mapInArrow(compared, "chunk bigint, at binary, found binary")
            .groupBy("chunk").agg(F.collect_list(F.struct("at", "found")).alias("answers")))
    return chunks.join(gone, "chunk", "left").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


# Rows with ``found`` are answers already; the others are to be compared.
SURROUNDING = ["mark", "doc", "chunk", "at", "before", "text", "found"]
TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int8(), pa.binary(), pa.binary()]
