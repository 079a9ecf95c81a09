"""Stretches of text that repeat with a fixed period, found by internal pattern matching.

A stretch that repeats with period ``q`` holds a block of ``m`` words, ``m`` the first
power of two from ``q`` on, whose next occurrence starts ``q`` words later. So for
every power of two, blocks at multiples of half their length are looked up in the
suffix array of the words, where all occurrences of a block lie side by side. A
wavelet tree over that array gives the first occurrence after the block. If it lies
within the block's own length, the distance is a period; neighbouring blocks with the
same distance belong to one stretch, whose ends lie less than half a block further out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.tokens import text_chunks

# A run repeats its period at least this many times and has at least this many words.
REPEATS, SHORTEST = 4, 6
FIRST_BLOCK = 4

RUNS_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_groups(symbols: np.ndarray, longest_block: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array by prefix doubling, with where each block's occurrences lie in it.

    Returns the array, without suffixes whose first block occurs once, and rows
    ``length, start, low, high`` of the blocks that occur again, by length and start.
    It is sorted by as many symbols as the longest block has. The last symbol must
    occur once.
    """
    size = len(symbols)
    order = np.argsort(symbols)
    ranks = np.empty(size, np.int64)
    slots = np.arange(size)
    suffixes, key, length, found = order.copy(), symbols[order].astype(np.int64), 1, []
    repeated = slots[:0]
    while True:
        # ``order`` holds the suffixes at ``slots``, whose groups ``key`` tells apart.
        first = np.concatenate([[True], key[1:] != key[:-1]])
        begins = np.flatnonzero(first)
        counts = np.diff(np.append(begins, len(key)))
        low = np.repeat(slots[begins], counts)
        ranks[order] = low
        again = np.repeat(counts, counts) > 1
        order, slots, low, counts = order[again], slots[again], low[again], np.repeat(counts, counts)[again]
        if length == FIRST_BLOCK:
            repeated = slots
        if length >= FIRST_BLOCK:
            blocks = np.stack([np.full(len(order), length), order, low, low + counts], axis=1)[order % (length // 2) == 0]
            found.append(blocks[np.argsort(blocks[:, 1])])
        if not len(order) or length >= longest_block:
            break
        # Suffixes that are still equal are sorted by what follows their first ``length`` symbols.
        key = low * size + ranks[order + length]
        by_key = np.argsort(key)
        order, key = order[by_key], key[by_key]
        suffixes[slots] = order
        length *= 2
    blocks = np.concatenate([np.empty((0, 4), np.int64), *found])
    blocks[:, 2:] = np.searchsorted(repeated, blocks[:, 2:])
    return suffixes[repeated], blocks


def wavelet_levels(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The levels of a wavelet tree, top bit first: per level the bit and how many values before each place have it unset.

    Levels are made anew for each pass, so only one is held at a time.
    """
    for bit in reversed(range(int(values.max(initial=0)).bit_length())):
        unset = (values >> bit) & 1 == 0
        yield bit, np.concatenate([[0], np.cumsum(unset)])
        values = np.concatenate([values[unset], values[~unset]])


def range_successors(values: np.ndarray, low: np.ndarray, high: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each query, the smallest of ``values[low:high]`` above ``after``, which is one of them; -1 if there is none."""
    at, to, smaller = low.copy(), high.copy(), np.zeros(len(low), np.int64)
    for bit, unset in wavelet_levels(values):
        a, b, ones = unset[at], unset[to], (after >> bit) & 1 == 1
        smaller += np.where(ones, b - a, 0)
        at, to = np.where(ones, unset[-1] + at - a, a), np.where(ones, unset[-1] + to - b, b)
    at, to, nth, found = low.copy(), high.copy(), smaller + 1, np.zeros(len(low), np.int64)
    none = nth >= high - low
    nth[none] = 0
    for bit, unset in wavelet_levels(values):
        a, b = unset[at], unset[to]
        ones = nth >= b - a
        nth -= np.where(ones, b - a, 0)
        found |= ones.astype(np.int64) << bit
        at, to = np.where(ones, unset[-1] + at - a, a), np.where(ones, unset[-1] + to - b, b)
    found[none] = -1
    return found


def periodic_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``start, length, period`` of all maximal runs, by start and period.

    ``symbols`` are one or more sequences of at most ``longest`` symbols, each ended
    by a symbol that occurs nowhere else.
    """
    suffixes, blocks = suffix_groups(symbols, max(FIRST_BLOCK, longest // REPEATS))
    length, starts, low, high = blocks.T
    distance = range_successors(suffixes, low, high, starts) - starts
    near = (distance <= length) & (distance > np.where(length == FIRST_BLOCK, 0, length // 2))
    size, runs = len(symbols), [np.empty((0, 3), np.int64)]
    for block in np.unique(length[near]).tolist():
        step, level = block // 2, near & (length == block)
        joined = (np.diff(starts[level]) == step) & (np.diff(distance[level]) == 0)
        first = np.flatnonzero(np.concatenate([[True], ~joined]))
        last = np.append(first[1:], len(joined) + 1) - 1
        begin, end, period = starts[level][first], starts[level][last] + block, distance[level][first]

        def matching(places: np.ndarray) -> np.ndarray:
            """In each row of places, how many match the symbol one period later before the first that doesn't."""
            inside = (places >= 0) & (places + period[:, None] < size)
            places = np.where(inside, places, 0)
            same = inside & (symbols[places] == symbols[np.where(inside, places + period[:, None], 0)])
            return np.logical_and.accumulate(same, axis=1).sum(axis=1)

        begin = begin - matching(begin[:, None] - 1 - np.arange(step))
        end = end + matching(end[:, None] + np.arange(step)) + period
        runs.append(np.stack([begin, end - begin, period], axis=1))
    found = np.concatenate(runs)
    found = found[found[:, 1] >= np.maximum(SHORTEST, REPEATS * found[:, 2])]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs_of_texts(doc_id: pa.Array, text: pa.Array) -> pa.RecordBatch:
    """One row of ``RUNS_SCHEMA`` per text."""
    split = pc.ascii_split_whitespace(pc.fill_null(text, ""))
    offsets = split.offsets.to_numpy()
    coded = split.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    ids, owner = coded.indices.to_numpy(zero_copy_only=False), np.repeat(np.arange(len(text)), np.diff(offsets))
    # White space at either end leaves an empty word there.
    blank = pc.index(coded.dictionary, "").as_py()
    ids, owner = ids[ids != blank], owner[ids != blank]
    counts = np.bincount(owner, minlength=len(text))
    ends = np.cumsum(counts)
    symbols = np.insert(ids.astype(np.int64), ends, len(coded.dictionary) + np.arange(len(text)))
    runs = periodic_runs(symbols, int(counts.max(initial=0)))

    doc = np.searchsorted(ends + np.arange(len(text)), runs[:, 0])
    start = runs[:, 0] - doc  # without the end symbols before it
    change = np.bincount(start + runs[:, 2], minlength=len(ids) + 1) - np.bincount(start + runs[:, 1], minlength=len(ids) + 1)
    kept = np.cumsum(change)[:-1] == 0
    words = coded.dictionary.take(pa.array(ids[kept]))
    bounds = lambda per_doc: pa.array(np.concatenate([[0], np.cumsum(per_doc)]), pa.int32())
    lines = pa.ListArray.from_arrays(bounds(np.bincount(owner[kept], minlength=len(text))), words)
    found = pa.StructArray.from_arrays([pa.array(start - (ends - counts)[doc]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUN_TYPE))
    per_doc = pa.ListArray.from_arrays(bounds(np.bincount(doc, minlength=len(text))), found)
    return pa.RecordBatch.from_arrays([doc_id, pa.array(counts), per_doc, pc.binary_join(lines, " ")],
                                      names=["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs in the words of ``doc_id, text``, and the text with each run cut to its first period.

    Words are what white space (ASCII) separates. A run is a stretch of words that
    repeats with its smallest period at least four times, has at least six words and
    can't be extended. ``runs`` gives start (counted in words from 0), length and
    period; ``collapsed`` joins the kept words by one space. A null, empty or blank
    text has no words and no runs; a text is held whole by one task, however long; rows
    that share a ``doc_id`` or have none are each returned; an empty table gives an
    empty result; other columns are ignored.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield runs_of_texts(chunk["doc_id"], chunk["text"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(found, RUNS_SCHEMA)
