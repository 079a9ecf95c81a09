"""Periodic runs, web archives and token alignment against plain computations on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riverbed.llm import alignment, periodic_runs, warc
from riverbed.llm.heavy_keys import join_totals
from riverbed.llm.tokens import TokenEncoder, tokenizer_file, tokenizer_json


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal run by trying all periods at all places."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            start = i
            while i < n - q and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            i += 1
    return sorted(found)


def periodic_texts() -> list[str | None]:
    """Made-up words in which runs of all sizes start, end and overlap anywhere."""
    pick, texts = random.Random(3), [None, "", " \n ", "a " * 5, " b" * 6, "x y " * 7, "a b " * 30_000 + "end"]
    for size in [7, 20, 60, 150] * 100:
        words, letters = [], pick.choice((1, 2, 3, 50))
        while len(words) < size:
            part = [str(pick.randrange(letters)) for _ in range(pick.randrange(1, 12))]
            words += (part * 9)[:pick.randrange(1, 9 * len(part))] if pick.random() < 0.4 else part[:1]
        texts.append(pick.choice(("", "\t")) + pick.choice((" ", "\r\n")).join(words[:size]))
    return texts


def test_runs_equal_those_found_by_trying_every_period(spark):
    texts = periodic_texts()
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "c " * 9, "extra"), (5, "d " * 9, "extra")]
    found = periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs string")).collect()
    assert len(found) == len(rows)
    got = Counter((r.doc_id, r.n_words, tuple(tuple(x) for x in r.runs), r.collapsed) for r in found)
    want, n_runs = Counter(), 0
    for doc, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words) - 1, 2)]
        cut = {k for start, length, q in runs for k in range(start + q, start + length)}
        want[doc, len(words), tuple(runs), " ".join(w for k, w in enumerate(words) if k not in cut)] += 1
        n_runs += len(runs)
    assert got == want and n_runs > 200
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_range_successors():
    pick = np.random.default_rng(1)
    values = pick.permutation(200)
    low = pick.integers(0, 199, 500)
    high = np.minimum(200, low + pick.integers(1, 60, 500))
    after = values[(low + high) // 2 - (low == high)]
    want = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, after)]
    assert periodic_runs.range_successors(values, low, high, after).tolist() == want


PAGE = "<p>" + "a made-up page " * 9 + "</p>"
PAGES = [(5, "http://a.example/é x\n", PAGE), (3, None, PAGE), (7, "u", PAGE), (7, "u", PAGE), (7, "u", "other " * 40), (8, "u", ""), (9, "u", None),
         (10, "u", "short"), (11, "u", "short"), (None, "u", PAGE), (12, "u", "x\r\n\r\n" * 300_000), (13, "u", PAGE + "İ")]


@pytest.mark.parametrize("pages", [PAGES, PAGES * 40])
def test_archives_give_back_every_page(spark, tmp_path, pages):
    table = spark.createDataFrame([(*p, "extra") for p in pages], "page_id bigint, url string, html string, payload string").repartition(3)
    warc.write_archives(table, f"{tmp_path}/a")
    got = Counter((r.page_id, r.record_type, r.payload if r.payload is None else bytes(r.payload), r.payload_bytes, r.payload_digest, r.refers_to)
                  for r in warc.read_archives(spark, f"{tmp_path}/a").collect())
    want = Counter()
    for page, _, html in pages:
        data = (html or "").encode()
        again = html == PAGE and page in (5, 7)
        want[page, "revisit" if again else "response", None if again else data, len(data), hashlib.sha256(data).hexdigest(), 3 if again else None] += 1
    assert got == want


def test_archives_begin_with_their_dictionary(spark, tmp_path):
    import zstandard

    pages = spark.createDataFrame([(i, f"http://a.example/{i}", PAGE + str(i) * 50) for i in range(500)], "page_id bigint, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/a", dictionary_bytes=4096)
    data = max((tmp_path / "a").iterdir(), key=lambda f: f.stat().st_size).read_bytes()
    magic, size = np.frombuffer(data[:8], "<u4").tolist()
    assert magic == 0x184D2A5D and size > 0
    frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size])).decompressobj()
    assert frames.decompress(data[8 + size:]).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
    assert len(frames.unused_data) < 500 * 150  # each page is a small frame of its own
    warc.write_archives(pages.limit(0), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b").count() == 0


@pytest.fixture(scope="module")
def tokenizers():
    return tokenizer_json("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def odd_texts(n: int) -> list[str | None]:
    """Made-up texts of pieces that tokenizers treat in their own ways."""
    pick = random.Random(2)
    pieces = ["hello ", "Wörld", " ", "  ", "\n", "\t", "1234", "<|endoftext|>", "<s>", "İ", "ﬁ", "☃", "𝄞", "don't", "\x00", ".", ",", "<0x41>", "日本", "é", " ", "ALİ,"]
    return [None, "", " ", "▁", "a▁ b", *("".join(pick.choices(pieces, k=pick.randrange(1, 30))) for _ in range(n))]


def plain_groups(text: str | None, tokenizers) -> list[tuple[list[int], list[int]]]:
    """Tokens between the places where both kinds end, from whole texts."""
    encoder, pieces, tokens, _ = alignment.loaded(*tokenizers)
    if not text:
        return []
    ids = encoder.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)
    data = [[tokens[k][i].as_py() for i in ids[k]] for k in (0, 1)]
    if any(b"".join(d) != f" {text}".encode() for d in data):
        return []
    ends = [np.cumsum([len(t) for t in d]).tolist() for d in data]
    groups, a, b = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((ids[0][a:i], ids[1][b:j]))
        a, b = i, j
    return groups


def written(groups) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_groups_and_link_counts(spark, tokenizers):
    texts = odd_texts(600) + ["the same text, again and again."] * 40
    groups = [plain_groups(t, tokenizers) for t in texts]
    links = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_a int").repartition(5)
    assert {r.doc_id: r.groups for r in alignment.token_groups(docs, *tokenizers).collect()} == dict(enumerate(map(written, groups)))
    for r in alignment.link_agreement(docs, *tokenizers).collect():
        mine = groups[r.doc_id]
        ends = [(a[-1], b[-1]) for a, b in mine]
        assert r[1:] == (sum(len(a) for a, _ in mine), sum(len(b) for _, b in mine), len(mine), len(mine), sum(links[e] == best[e[1]] for e in ends),
                         sum(links[e] for e in ends), hashlib.sha256(written(mine).encode()).hexdigest() if mine else "")
    assert alignment.link_agreement(docs.limit(0), *tokenizers).count() == 0


def test_pairs_of_a_chunk_are_sorted_not_collected(spark, tokenizers):
    docs = spark.createDataFrame([(1, "a word and another word")], "doc_id bigint, text string")
    plan = alignment.link_agreement(docs, *tokenizers)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" not in plan


def test_ids_equal_the_tokenizers_on_any_letters():
    pick = random.Random(9)
    letters = "aZ9.,;:!?|)('-\" \t\n" * 3 + "İıßéÉΣσςǅΩ日本١²½ﬁ̇ ‍☃𝄞"
    texts = ["ALİ,", *("".join(pick.choices(letters, k=pick.randrange(1, 25))) for _ in range(20_000))]
    encoder = TokenEncoder.of(tokenizer_json())
    ids, starts = encoder.encode(pa.array(texts))
    want = [e.ids for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    differing = [t for t, a, b, w in zip(texts, starts, starts[1:], want) if ids[a:b].tolist() != w]
    assert not differing


def test_heavy_keys_join_like_others(spark, tmp_path):
    spark.range(30_000).select(F.when(F.col("id") < 20_000, 0).otherwise(F.col("id")).alias("key"), "id").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    totals = rows.groupBy("key").agg(F.count("*").alias("n")).where("key % 2 = 0")
    found = join_totals(rows, totals, ["key"], "n").agg(F.count("*"), F.sum("n"), F.countDistinct("id")).first()
    assert tuple(found) == (25_000, 20_000 * 20_000 + 5_000, 25_000)
