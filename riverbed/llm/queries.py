"""Each operator applied to its whole table.

The results are digests: ids, counts and hashes that identify what an operator
returned, without repeating whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import alignment, html_text, lines, mixing, neighbours, packing, simhash, substrings, token_files, toxicity, warc
from riverbed.llm.tokens import tokenizer_file, tokenizer_json
from riverbed.session import work_path

TOXIC_SCORE = 0.3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's ids went when packed into sequences of 4096."""
    pieces = packing.pack(table(spark, sf_dir, "documents"), tokenizer_json())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length and checksum of every document as read back from token files."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_json())
    return token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words the mix takes from every document, with its source's size and target."""
    return mixing.mix(table(spark, sf_dir, "documents")).drop("source")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page, with its length."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return html_text.with_article_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def boilerplate_free_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that many sources share, and how many it lost."""
    return lines.without_boilerplate(table(spark, sf_dir, "documents"), removed="n_removed").select("doc_id", "text", "n_removed")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents that are not held out."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    known = docs.select("doc_id", "text").join(labels.where(~held_out()), "doc_id")
    return toxicity.train(known)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; it is predicted toxic from a score of 0.3."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity_model(spark, docs, sf_dir).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one holds."""
    found = substrings.without_repeats(table(spark, sf_dir, "documents"), length=50)
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def tokenizer_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on every document, judged by all documents."""
    docs = table(spark, sf_dir, "documents")
    return alignment.link_agreement(docs, tokenizer_json("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from web archives, with size and digest of its payload."""
    path = work_path(spark, "web-archives")
    warc.write_archives(table(spark, sf_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def run_digests(runs: DataFrame) -> DataFrame:
    """From what ``periodic_runs.find_runs`` returns: the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return runs.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
