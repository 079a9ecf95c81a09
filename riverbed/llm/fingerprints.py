"""Document fingerprints that add up: a multiset hash of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo powers of two. Hence the order of
paragraphs doesn't matter, and one can be added or taken away without reading
the rest. Four 64-bit numbers hashed from whole paragraphs tell documents apart;
128 counters, to which each short stretch of bytes adds or subtracts one, make
fingerprints of similar documents similar. They have 32 bits, which no single text
can exceed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riverbed.llm.tokens import text_chunks

FINGERPRINT = np.dtype([("exact", "<u8", 4), ("counters", "<i4", 128)])
COUNTERS = 128
STRETCH = 8
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def fingerprint_texts(text: pa.Array) -> np.ndarray:
    """A ``FINGERPRINT`` for every text. A null text counts as empty."""
    from xxhash import xxh3_64_intdigest

    split = pc.split_pattern(pc.fill_null(text, "").cast(pa.large_string()), "\n")
    offsets = split.offsets.to_numpy()
    paragraphs = split.values.slice(offsets[0], offsets[-1] - offsets[0])
    docs = len(offsets) - 1
    owner = np.repeat(np.arange(docs), np.diff(offsets))
    out = np.zeros(docs, FINGERPRINT)

    whole = np.fromiter((xxh3_64_intdigest(p) for p in paragraphs.to_pylist()), np.uint64, len(paragraphs))
    np.add.at(out["exact"], owner, _mixed(whole[:, None] * MULTIPLIERS + MULTIPLIERS[::-1]))

    bounds = np.frombuffer(paragraphs.buffers()[1], np.int64)[paragraphs.offset:paragraphs.offset + len(paragraphs) + 1]
    data = np.frombuffer(paragraphs.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    lengths = np.diff(bounds)
    # Stretches may not run over the end of a paragraph; a paragraph shorter than
    # a stretch counts once as a whole.
    left = (np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))).astype(np.int32)
    cell = np.repeat((owner * COUNTERS).astype(np.int32), lengths)
    cells, signs = [], []
    for shift in range(min(STRETCH, max(0, len(data) - STRETCH + 1))):
        stretch = _mixed(np.frombuffer(data, "<u8", (len(data) - shift) // STRETCH, shift))
        inside = left[shift::STRETCH][:len(stretch)] >= STRETCH
        stretch = stretch[inside]
        cells.append(cell[shift::STRETCH][:len(inside)][inside] + (stretch >> np.uint64(57)).astype(np.int32))
        signs.append((stretch & np.uint64(1)).astype(np.int8) * 2 - 1)
    short = (lengths < STRETCH) & (lengths > 0)
    cells.append((owner[short] * COUNTERS + (whole[short] >> np.uint64(57)).astype(np.int64)).astype(np.int32))
    signs.append((whole[short] & np.uint64(1)).astype(np.int8) * 2 - 1)
    sums = sum(np.bincount(c, weights=s, minlength=docs * COUNTERS) for c, s in zip(cells, signs))
    out["counters"] = sums.reshape(docs, COUNTERS).astype(np.int64).astype(np.int32)
    return out


def combined(a: np.ndarray, b: np.ndarray, sign: int = 1) -> np.ndarray:
    """Fingerprints of ``a`` with the paragraphs of ``b`` added, or taken away if ``sign`` is -1."""
    out = np.zeros(len(a), FINGERPRINT)
    for field in FINGERPRINT.names:
        out[field] = a[field] + b[field] if sign > 0 else a[field] - b[field]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """About the share of text that two documents have in common, 0 to 1; 1 if they are equal."""
    x, y = a["counters"].astype(np.float64), b["counters"].astype(np.float64)
    size = (x * x).sum(axis=1) + (y * y).sum(axis=1)
    same = (a["exact"] == b["exact"]).all(axis=1)
    return np.where(same, 1.0, np.clip(2 * (x * y).sum(axis=1) / np.maximum(size, 1), 0, 1))


def with_fingerprints(df: DataFrame, texts: dict[str, str], compared: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by their fingerprints, as hexadecimal strings.

    ``texts`` names the fingerprint of each text column; ``compared`` names columns
    for the likeness of two fingerprints. Other columns stay. Null and empty texts
    are equal; repeated rows are each returned; an empty table gives an empty result.
    """
    kept = [f for f in df.schema.fields if f.name not in texts]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"`{n}` string" for n in texts.values()] + [f"`{n}` double" for n in compared])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, next(iter(texts))):
            found = {name: fingerprint_texts(chunk[column]) for column, name in texts.items()}
            yield pa.RecordBatch.from_arrays(
                [chunk[f.name] for f in kept] + [pa.array([x.tobytes().hex() for x in found[n]], pa.string()) for n in texts.values()]
                + [pa.array(likeness(found[a], found[b])) for a, b in compared.values()],
                names=[*(f.name for f in kept), *texts.values(), *compared])

    return df.mapInArrow(hashed, schema)
