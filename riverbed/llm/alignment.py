"""Which tokens of two tokenizers cover the same text, found by pointer jumping.

Both tokenizers cut the same bytes. Every token points to the token reaching
farthest right among those it overlaps. Following pointers, two steps at a time,
then four, and so on, leads to the last token before a place where tokens of both
kinds end. Tokens that arrive at the same one form a group.

The pairs of tokens that end a group together are links. How often a pair is linked
in the whole corpus says how well two vocabularies agree on it.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.heavy_keys import join_totals
from riverbed.llm.tokens import TokenEncoder, spans_to_positions, text_chunks
from riverbed.session import work_path

# Text aligned at once, in bytes. The more, the fewer rows a frequent pair of tokens has.
CHUNK_BYTES = 2 << 20

# A chunk is one long row, and Spark may read all rows of a file at once.
CHUNKS_PER_FILE = 16

WORDS_AT_ONCE = 256


def byte_level_tokens(definition: str) -> pa.Array:
    """The bytes of every token of a byte-level tokenizer, whose vocabulary writes each byte as one letter.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    names = sorted(TokenEncoder.of(definition).tokenizer.get_vocab().items(), key=lambda token: token[1])
    return pa.array([bytes(byte[c] for c in name) for name, _ in names], pa.large_binary())


def piece_tokens(pieces) -> pa.Array:
    """The bytes of every piece: a low line stands for a space, and ``<0x41>`` for one byte."""
    names = [pieces.id_to_piece(i) for i in range(pieces.vocab_size())]
    return pa.array([bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                     for i, name in enumerate(names)], pa.large_binary())


@functools.lru_cache(2)
def loaded(byte_tokenizer: str, piece_model: bytes):
    """Both tokenizers, the bytes of their tokens, and ids as text with each mark that may follow one."""
    from sentencepiece import SentencePieceProcessor

    encoder, pieces = TokenEncoder.of(byte_tokenizer), SentencePieceProcessor(model_proto=piece_model)
    if any("▁" in pieces.id_to_piece(i).lstrip("▁") for i in range(pieces.vocab_size())):
        raise ValueError("pieces that run over the end of a word can't be aligned")
    tokens = byte_level_tokens(byte_tokenizer), piece_tokens(pieces)
    ids = range(max(map(len, tokens)))
    return encoder.tokenizer, pieces, tokens, pa.array([f"{i}{mark}" for mark in ",|;" for i in ids], pa.large_binary())


def ends_cleanly(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the bytes before each end are printable ASCII or a letter such as é, but no white space.

    Neither tokenizer joins a space to such a character before it.
    """
    last, before = data[end - 1], data[end - 2]
    return (last > 0x20) & (last < 0x7F) | (before == 0xC3) & (last >= 0x80)


def words_of(spaced: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Texts that begin with a space, cut where a space begins a word, and where each text's words begin."""
    bounds = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[:bounds[-1]]
    spaces = np.flatnonzero(data == 0x20)
    word = np.zeros(len(data), bool)
    word[spaces[ends_cleanly(data, spaces)]] = True
    word[bounds[1:] - 1] = False  # the second tokenizer can't encode a lone space by itself
    word[bounds[:-1]] = True
    starts = np.flatnonzero(word)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, bounds[-1])), spaced.buffers()[2]])
    return words.dictionary_encode(), np.searchsorted(starts, bounds)


def encode_words(words: pa.Array, encode: Callable[[list[str]], list[list[int]]], tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of distinct words in a row, and where each word's ids begin and how many they are.

    Calls cost more than short words do, so words are encoded a few hundred at a time
    as one text and told apart by the bytes of their tokens.
    """
    ends = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1]
    size, token_bytes, text = np.diff(ends), pc.binary_length(tokens).to_numpy(), words.to_pylist()
    clean = ends_cleanly(np.frombuffer(words.buffers()[2] or b"", np.uint8), ends[1:]) & (size > 1)
    groups = [g for g in np.split(np.flatnonzero(clean), range(WORDS_AT_ONCE, int(clean.sum()), WORDS_AT_ONCE)) if len(g)]
    alone, parts, at = [*np.flatnonzero(~clean).tolist()], [], 0
    start, count = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    for group, ids in zip(groups, encode(["".join([text[i] for i in g.tolist()]) for g in groups])):
        ids = np.array(ids, np.uint16)
        reached, wanted = np.cumsum(token_bytes[ids]), np.cumsum(size[group])
        last = np.searchsorted(reached, wanted)
        if reached[-1] != wanted[-1] or not np.array_equal(reached[last], wanted):
            alone += group.tolist()  # a word whose bytes the tokenizer changes
            continue
        count[group] = np.diff(last, prepend=-1)
        start[group] = at + last + 1 - count[group]
        parts.append(ids)
        at += len(ids)
    for i, ids in zip(alone, encode([text[i] for i in alone])):
        start[i], count[i] = at, len(ids)
        parts.append(np.array(ids, np.uint16))
        at += len(ids)
    return np.concatenate([*parts, np.empty(0, np.uint16)]), start, count


def ids_of(index: np.ndarray, starts: np.ndarray, ids: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, from those of their words, and where each text's ids begin."""
    return ids[spans_to_positions(start[index], count[index])], np.concatenate([[0], np.cumsum(count[index])])[starts]


def joined_bytes(tokens: pa.Array, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens' bytes in a row, where each text's bytes begin in them, and where each token ends."""
    taken = tokens.take(pa.array(ids))
    bounds = np.frombuffer(taken.buffers()[1], np.int64)[:len(ids) + 1]
    return np.frombuffer(taken.buffers()[2] or b"", np.uint8), bounds[starts], bounds[1:]


@dataclass
class Aligned:
    """Tokens and groups of a batch of texts. Counts are per text, links and groups in text order."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray
    groups: list[bytes]


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B, the token of B that ends its group.

    Tokens are given by the place where they end; each begins where the one before
    it ends, and both kinds cover the same bytes.
    """
    n_b = len(ends_b)
    # What covers a token's last byte on the other side overlaps it and reaches farthest.
    over_b = np.searchsorted(ends_a, ends_b)
    further = ends_a[over_b] > ends_b
    pointer = np.concatenate([np.where(further, n_b + over_b, np.arange(n_b)), np.searchsorted(ends_b, ends_a)])
    while True:
        doubled = pointer[pointer]
        if np.array_equal(doubled, pointer):
            return pointer[n_b:], pointer[:n_b]
        pointer = doubled


def align(text: pa.Array, byte_tokenizer: str, piece_model: bytes) -> Aligned:
    """Align the tokens of every text, with a space before it.

    A text has no tokens if it is null or empty, or if either tokenizer changes its bytes.
    """
    tokenizer, pieces, (tokens_a, tokens_b), marked = loaded(byte_tokenizer, piece_model)
    empty, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    spaced = pc.binary_join_element_wise(empty, pc.fill_null(text, "").cast(pa.large_string()), space)
    words, starts = words_of(spaced)
    # The second tokenizer puts the space before a text itself.
    encoders = (lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
                lambda texts: pieces.encode([t[1:] for t in texts], num_threads=1))
    (ids_a, starts_a), (ids_b, starts_b) = (ids_of(words.indices.to_numpy(), starts, *encode_words(words.dictionary, encode, tokens))
                                            for encode, tokens in zip(encoders, (tokens_a, tokens_b)))

    whole = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)
    cuts = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset:spaced.offset + len(text) + 1]
    (bytes_a, cuts_a, _), (bytes_b, cuts_b, _) = joined_bytes(tokens_a, ids_a, starts_a), joined_bytes(tokens_b, ids_b, starts_b)
    same = np.array([z - y > 1 and np.array_equal(whole[y:z], bytes_a[a:b]) and np.array_equal(whole[y:z], bytes_b[c:d]) for y, z, a, b, c, d in
                     zip(cuts, cuts[1:], cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])], bool)
    n_a, n_b = np.diff(starts_a) * same, np.diff(starts_b) * same
    ids_a, ids_b = ids_a[np.repeat(same, np.diff(starts_a))], ids_b[np.repeat(same, np.diff(starts_b))]

    lengths = [pc.binary_length(t).to_numpy() for t in (tokens_a, tokens_b)]
    ends_a, ends_b = np.cumsum(lengths[0][ids_a]), np.cumsum(lengths[1][ids_b])
    last_a, last_b = group_ends(ends_a, ends_b)
    closing = last_b == np.arange(len(ids_b))  # tokens of B that end a group
    group_a, group_b = (np.cumsum(closing) - 1)[last_a], (np.cumsum(closing) - 1)[last_b]
    n_all = int(closing.sum())
    in_a, in_b = np.bincount(group_a, minlength=n_all), np.bincount(group_b, minlength=n_all)
    link_a = np.cumsum(in_a) - 1  # tokens of A that end a group

    # A group is written as its ids of A, then of B; each id brings the mark after it.
    written = np.empty(len(ids_a) + len(ids_b), np.int64)
    size = len(marked) // 3
    mark = np.zeros(len(ids_a), np.int64)
    mark[link_a] = size
    written[np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[group_a]] = ids_a + mark
    written[np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]] = ids_b + np.where(closing, 2 * size, 0)
    groups, _, ends = joined_bytes(marked, written, np.zeros(1, np.int64))
    ends = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    n_groups = np.bincount(np.repeat(np.arange(len(text)), n_b)[closing], minlength=len(text))
    return Aligned(n_a, n_b, n_groups, ids_a[link_a], ids_b[closing], [groups[a:max(a, b - 1)].tobytes() for a, b in zip(ends, ends[1:])])


def token_groups(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """The groups of every row of ``doc_id, text``, written as ``a1,a2|b1;a3|b2,b3`` with the ids of both tokenizers.

    A text without tokens (see ``align``) has an empty string; repeated rows are each
    returned; an empty table gives an empty result; other columns are ignored.
    """

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = align(chunk["text"], byte_tokenizer, piece_model)
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(found.groups, pa.binary()).cast(pa.string())], names=["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(grouped, "doc_id bigint, groups string")


PER_TEXT = ("doc_id", "n_a", "n_b", "n_groups")
CHUNK_SCHEMA = (f"chunk bigint, {', '.join(f'{name} array<bigint>' for name in PER_TEXT)}, groups_sha256 array<string>, "
                "pairs array<struct<a: int, b: int, n: bigint>>, links binary")
SUMMARY_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def link_agreement(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """How the two tokenizers agree on every row of ``doc_id, text``, judged by the whole corpus.

    ``count_sum`` adds up, over a text's links, how often the corpus links the same
    pair of ids; ``n_best`` counts the links to the partner that their id of the
    second tokenizer has most often. ``groups_sha256`` is the digest of what
    ``token_groups`` returns, empty for a text without tokens. Odd rows are treated
    as there.
    """

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for chunk in text_chunks(batches, limit=CHUNK_BYTES):
            found = align(chunk["text"], byte_tokenizer, piece_model)
            pairs, links, counts = np.unique(found.linked_a.astype(np.int64) << 32 | found.linked_b, return_inverse=True, return_counts=True)
            listed = lambda values: pa.array([values.tolist()], pa.list_(pa.int64()))
            each = pa.StructArray.from_arrays([pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()), pa.array(counts)], ["a", "b", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([chunk["doc_id"].to_pylist()], pa.list_(pa.int64())), listed(found.n_a), listed(found.n_b), listed(found.n_groups),
                 pa.array([[hashlib.sha256(g).hexdigest() if g else "" for g in found.groups]]),
                 pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), each), pa.array([links.astype("<u4").tobytes()])],
                names=["chunk", *PER_TEXT, "groups_sha256", "pairs", "links"])
            number += 1

    def summed(chunk: pa.Table, counted: pa.Table) -> pa.Table:
        row = {name: chunk[name][0] for name in chunk.schema.names}
        per_text = {name: row[name].values.to_numpy(zero_copy_only=False) for name in PER_TEXT[1:]}
        links = np.frombuffer(row["links"].as_buffer(), "<u4").astype(np.int64)
        values = np.zeros((2, int(links.max(initial=-1)) + 1), np.int64)
        values[:, counted["at"].to_numpy()] = counted["total"].to_numpy(), counted["best"].to_numpy()
        sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(values[:, links], axis=1)], axis=1)
        ends = np.concatenate([[0], np.cumsum(per_text["n_groups"])])
        count_sum, n_best = np.diff(sums[:, ends], axis=1)
        return pa.table([row["doc_id"].values, *map(pa.array, (*per_text.values(), per_text["n_groups"], n_best, count_sum)), row["groups_sha256"].values],
                        names=[*PER_TEXT, "n_links", "n_best", "count_sum", "groups_sha256"])

    spark = docs.sparkSession
    stored, totalled = work_path(spark, "aligned-texts"), work_path(spark, "aligned-pairs")
    (docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(chunked, CHUNK_SCHEMA)
     .write.option("compression", "zstd").option("maxRecordsPerFile", CHUNKS_PER_FILE).parquet(stored))
    chunks = spark.read.parquet(stored)
    pairs = chunks.select("chunk", F.posexplode("pairs").alias("at", "pair")).select("chunk", "at", "pair.*")
    pairs.groupBy("a", "b").agg(F.sum("n").alias("total"), F.count("*").alias("chunks")).write.parquet(totalled)
    totals = spark.read.parquet(totalled)
    # One row per id of the second tokenizer, so never more than its vocabulary.
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    judged = totals.join(F.broadcast(most), "b").select("a", "b", "chunks", "total", (F.col("total") == F.col("most")).cast("bigint").alias("best"))
    counted = join_totals(pairs.drop("n"), judged, ["a", "b"], "chunks").select("chunk", "at", "total", "best")
    # Spark sorts the pairs by chunk, on disk if need be; a task holds those of one chunk at a time.
    return spark.read.parquet(stored).drop("pairs").groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(summed, SUMMARY_SCHEMA)
