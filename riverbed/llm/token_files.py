"""Token-id files: each document compressed by itself with a shared dictionary.

``write_token_files`` sorts documents by id and stores them in blocks. A block
holds one Zstandard frame per document, an index of where each frame begins and
the hash of the dictionary needed to read it, so a single short document can be
read without its neighbours. Blocks are rows of a Parquet table, which any store
that Spark can write will hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.shards import with_shard_start
from riverbed.llm.tokens import TokenEncoder, text_chunks

BLOCK_SCHEMA = """shard int, first_id bigint, last_id bigint, start_in_shard bigint, n_tokens bigint,
    dictionary_hash string, doc_ids array<bigint>, lengths array<bigint>, offsets array<bigint>, frames binary"""


def train_dictionary(docs: DataFrame, tokenizer: str, sample_docs: int = 2000,
                     longest_chars: int = 20_000, dictionary_bytes: int = 65_536) -> bytes:
    """A Zstandard dictionary for serialized ids, from at most ``sample_docs`` documents.

    It serves short documents, so texts above ``longest_chars`` are left out of
    the sample (they are still written whole). With too few documents to train
    on, the dictionary is empty and frames stand alone.
    """
    import zstandard

    share = min(1.0, sample_docs / max(1, docs.count()))
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003)
    rows = (docs.where((hashed <= share) & (F.length("text") <= longest_chars))
            .select("text").limit(sample_docs).toArrow())
    encoder = TokenEncoder.of(tokenizer)
    ids, starts = encoder.encode(rows["text"].combine_chunks())
    samples = [ids[a:b].tobytes() for a, b in zip(starts, starts[1:]) if b > a]
    try:
        return zstandard.train_dictionary(dictionary_bytes, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                      block_docs: int = 1024, level: int = 3, **sampling) -> None:
    """Encode ``doc_id, text`` and write them to ``path`` in ascending ``doc_id`` order.

    A null text is an empty document (its ids are just ``end_id``), a null
    ``doc_id`` sorts first, repeated rows are each kept, an empty table gives an
    empty file set, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    dictionary = train_dictionary(docs, tokenizer, **sampling)
    digest = hashlib.sha256(dictionary).hexdigest()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext

        encoder = TokenEncoder.of(tokenizer)
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=trained)
        shard, written = TaskContext.get().partitionId(), 0
        for chunk in text_chunks(batches):
            for at in range(0, chunk.num_rows, block_docs):
                part = chunk.slice(at, block_docs)
                ids, starts = encoder.encode(part["text"], end_id)
                frames = [compressor.compress(ids[a:b].tobytes()) for a, b in zip(starts, starts[1:])]
                doc_ids = part["doc_id"].to_pylist()
                known = [i for i in doc_ids if i is not None]
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "first_id": min(known, default=None), "last_id": max(known, default=None),
                    "start_in_shard": written, "n_tokens": len(ids), "dictionary_hash": digest,
                    "doc_ids": doc_ids, "lengths": np.diff(starts).tolist(),
                    "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "frames": b"".join(frames),
                }], schema=BLOCK_ARROW)
                written += len(ids)
        encoder.forget_words()

    spark = docs.sparkSession
    width = TokenEncoder.of(tokenizer).id_type.itemsize
    spark.createDataFrame([(digest, bytearray(dictionary), width)], "hash string, dictionary binary, id_bytes int") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    # Blocks are compressed already.
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCK_SCHEMA)
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("start_in_shard", pa.int64()),
    ("n_tokens", pa.int64()), ("dictionary_hash", pa.string()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())])

DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
DOCUMENT_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _decoded(spark: SparkSession, path: str, blocks: DataFrame, wanted: frozenset[int] | None = None) -> DataFrame:
    row = spark.read.parquet(f"{path}/dictionary").first()
    digest, dictionary, id_type = row["hash"], bytes(row["dictionary"]), f"<u{row['id_bytes']}"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        decompressor = zstandard.ZstdDecompressor(dict_data=trained)
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                if block["dictionary_hash"] != digest:
                    raise ValueError(f"block {block['first_id']}: written with another dictionary")
                lengths, offsets, frames = block["lengths"], block["offsets"], memoryview(block["frames"])
                starts = np.cumsum([block["shard_start"] + block["start_in_shard"], *lengths])[:-1].tolist()
                picked = [k for k, d in enumerate(block["doc_ids"]) if wanted is None or d in wanted]
                # Ids leave the files as little-endian unsigned 32-bit integers.
                ids = [np.frombuffer(decompressor.decompress(frames[offsets[k]:offsets[k + 1]]), id_type)
                       .astype("<u4").tobytes() for k in picked]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block["doc_ids"][k] for k in picked], pa.int64()),
                    pa.array([starts[k] for k in picked], pa.int64()),
                    pa.array([lengths[k] for k in picked], pa.int64()), pa.array(ids, pa.binary())], schema=DOCUMENT_ARROW)

    return blocks.mapInArrow(documents, DOCUMENT_SCHEMA)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id, start, n_tokens, ids``.

    ``start`` is the number of ids in all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    return _decoded(spark, path, with_shard_start(spark.read.parquet(f"{path}/blocks")))


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The stated documents only, through the index: other frames stay compressed."""
    blocks = with_shard_start(spark.read.parquet(f"{path}/blocks"))
    near = F.lit(False)
    for i in doc_ids:
        near = near | F.lit(i).between(F.col("first_id"), F.col("last_id"))
    return _decoded(spark, path, blocks.where(near), frozenset(doc_ids))
