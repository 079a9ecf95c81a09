"""Operators on tokens and texts against plain computations on small made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm import fingerprints, html_text, lines, mixing, packing, simhash, substrings, token_files, toxicity
from riverbed.llm.components import connected_components
from riverbed.llm.tokens import tokenizer_json

# The texts are made up: random words, with nulls, blanks, copies and a long one.
COLUMNS = "doc_id bigint, text string, source string, size string, row int"


def texts(n: int = 60) -> list[tuple]:
    pick = random.Random(5)
    words = ["river", "Stone", "über", "naïve", "12.5%", "don't", "a", "sky,", "end."] + [f"w{i}" for i in range(300)]
    made = [" ".join(pick.choices(words, k=pick.choice((1, 3, 40, 120)))) for _ in range(n)]
    shared = " ".join(pick.choices(words, k=60))
    for i in range(0, n, 7):
        made[i] += "\n" + shared + "\n" + made[(i + 1) % n]
    made += [None, "", "  \t\n ", made[3], made[3], "the " * 500, " ".join(pick.choices(words, k=30_000))]
    return [(i, t, [None, "b", "a", "hot", "hot"][i % 5], "extra", i) for i, t in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def token_ids():
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_str(tokenizer_json())
    return {r[0]: encoder.encode(r[1] or "", add_special_tokens=False).ids for r in texts()}


def test_token_files_give_back_every_id(spark, docs, none, token_ids, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/a", tokenizer_json(), block_docs=7)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_path}/a").collect()}
    start = 0
    for doc, ids in sorted(token_ids.items()):
        assert (found[doc].start, np.frombuffer(found[doc].ids, "<u4").tolist()) == (start, [*ids, 1])
        start += len(ids) + 1
    some = token_files.read_documents(spark, f"{tmp_path}/a", [3, 60]).collect()
    assert {r.doc_id: bytes(r.ids) for r in some} == {i: bytes(found[i].ids) for i in (3, 60)}
    token_files.write_token_files(none, f"{tmp_path}/b", tokenizer_json())
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_packing_holds_every_id_once(docs, none, token_ids):
    pieces = packing.pack(docs, tokenizer_json(), sequence_tokens=256).collect()
    whole, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(whole.get(p.doc_id, []))
        whole.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert whole == {i: [*ids, 2] for i, ids in token_ids.items()}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts).bit_count() == 1
    assert packing.pack(none, tokenizer_json()).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    key = packing.hilbert_key(cells, bits=3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def test_mix_meets_targets(docs, none):
    rows = mixing.mix(docs).collect()
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in texts()}
    assert {r.doc_id: r["size"] for r in rows} == size
    by = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        by.setdefault(r.source, [r.source_size, r.target, 0])[2] += r.taken
    assert all(abs(taken - target) <= 1 and target <= 2 * whole + 1e-6 for whole, target, taken in by.values())
    assert sum(t for _, t, _ in by.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(mixing.mix(docs).collect()) == sorted(rows)
    kept = mixing.mixed_documents(docs)
    assert kept.columns == docs.columns and kept.count() >= len({r.doc_id for r in rows if r.taken})
    assert mixing.mixed_documents(none).count() == 0


@pytest.mark.parametrize("often", [3, 100_000])
def test_repeated_strings_go_and_first_ones_stay(docs, none, often):
    seen, want = set(), {}
    for doc, text, *_ in texts():
        data, own = (text or "").encode(), set()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            own.add(data[i:i + 50])
            if data[i:i + 50] in seen:
                gone[i:i + 50] = True
        seen |= own
        want[doc] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    found = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in substrings.without_repeats(docs, often=often).collect()}
    assert found == want and any(n for _, n, _ in want.values())
    assert substrings.without_repeats(none).count() == 0


def test_common_passage_gives_one_row_a_mark():
    pick = random.Random(3)
    letters = lambda n: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=n)).encode()
    passage, count = letters(300), 400
    texts = [letters(100) + passage + letters(100) for _ in range(count)]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    found = substrings.marks(data, ends, 50)
    _, where, times = np.unique(found[1], return_inverse=True, return_counts=True)
    places, known_at, known = substrings.distinct_surroundings(data, np.arange(count)[::-1], ends, found, times[where] > 1, 50)
    assert max(Counter(mark for mark, *_ in places).values()) == 1
    repeated = {at + k for at, bits in zip(np.frombuffer(known_at, "<i4").tolist(), known.tolist()) for k in range(35) if bits >> k & 1}
    seen, want = set(), set()
    for i in range(count)[::-1]:
        own = [texts[i][k:k + 50] for k in range(451)]
        want |= {500 * i + k for k, window in enumerate(own) if window in seen}
        seen |= {*own}
    assert repeated == want and len(want) >= 251 * (count - 1)


def test_widespread_lines_stay_once(spark, none):
    rows = [(i, f"own line {i}\nshared by all\n\nshared by three {i % 2}", f"s{i % 5}", "x", i) for i in range(20)]
    rows += [(20, None, "s1", "x", 20), (21, "shared by all", None, "x", 21), (None, "shared by all", "s2", "x", 22)]
    found = {r.row: r for r in lines.without_boilerplate(spark.createDataFrame(rows, COLUMNS), min_sites=5, removed="gone").collect()}
    assert "shared by all" in found[0].text and found[0].gone == 0
    assert found[7].text == "own line 7\n" and found[7].gone == 2
    assert found[20].text is None and found[21].text == "" and found[22].text == "shared by all"
    assert lines.without_boilerplate(none).columns == none.columns


@pytest.mark.parametrize("max_bits", [2, 3])
def test_near_fingerprints_are_linked(spark, max_bits):
    pick = random.Random(2)
    base, values = pick.getrandbits(63), set()
    while len(values) < 300:  # more than share a key pair by pair
        value = base
        for _ in range(pick.choice((1, 2, 3, 5, 9))):
            value ^= 1 << pick.randrange(63)
        values.add(value)
    values = sorted(values)
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= max_bits and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    groups = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint bigint, first bigint")
    found = {r.id: r.component_id for r in connected_components(simhash.links(groups, max_bits)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == label


def test_copies_share_a_component(docs, none):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == len(texts())
    assert found[63].component_id == found[64].component_id == 3
    assert found[60].fingerprint == 0 and found[62].component_id == 60
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.component_id for r in found.values()}
    assert simhash.without_near_duplicates(none).count() == 0


def test_fingerprints_add_up(docs, none):
    import pyarrow as pa
    whole, swapped, first, second, empty, null = fingerprints.fingerprint_texts(
        pa.array(["one paragraph here\nand another one", "and another one\none paragraph here", "one paragraph here", "and another one", "", None]))[:, None]
    assert whole == swapped == fingerprints.combined(first, second) and first == fingerprints.combined(whole, second, -1)
    assert empty == null != first
    assert fingerprints.likeness(whole, swapped) == 1 > fingerprints.likeness(whole, first) > 0
    out = fingerprints.with_fingerprints(docs, {"text": "print"}, {"same": ("print", "print")})
    assert {r.same for r in out.collect()} == {1.0} and "size" in out.columns
    assert fingerprints.with_fingerprints(none, {"text": "print"}, {}).count() == 0


def test_likeness_of_long_repetitive_texts():
    import pyarrow as pa
    text, other = "the " * 40_000, "".join(random.Random(6).choices("abcdefgh ", k=40_000))
    whole, edited = fingerprints.fingerprint_texts(pa.array([text, text[:120_000] + other]))[:, None]
    assert fingerprints.likeness(whole, edited) > 0.7


def test_article_text_without_the_rest(spark):
    story = "This is a story that goes on for quite a while, and then a bit more than that. " * 3
    page = (f"<html><head><title>t</title><script>if (a < b) '</p>'</script></head><body><nav><ul><li><a>Home</a></li></ul></nav>"
            f"<article><h1>A&nbsp;title &amp; more</h1><p>{story}<p>Two\n <b>bo</b>ld words</article>"
            f"<div class='comments'><div class='comment'><p>I disagree with all of it.</p></div></div><footer>&copy; us</footer></body></html>")
    rows = [(1, page), (2, None), (3, ""), (4, "<p class='open>"), (5, "<div>" * 3000)]
    found = {r.page_id: r.text for r in html_text.with_article_text(spark.createDataFrame(rows, "page_id int, html string")).collect()}
    assert found[1] == " ".join(f"A title & more {story} Two bold words".split())
    assert [found[i] for i in (2, 3, 4, 5)] == [""] * 4


LONG = "This is a long paragraph that goes on for quite a while, and then for a bit more than that, as its author has much to say."


@pytest.mark.parametrize("page, text", [
    (f"<article><p>{LONG}</p></article><aside><p>{LONG}</p></aside><footer><p>{LONG}</p></footer>", LONG),
    (f"<body><article><p>{LONG}</p></article><div class='comments'><div class='comment'><p>{LONG}</p></div></div></body>", LONG),
    (f"<article><h1>News</h1><p>{LONG}</p><ul><li>one</li><li>two words</li><li>now three words</li></ul></article>", f"News {LONG} one two words now three words"),
    ("<p>Closed today.</p>", "Closed today."), ("<html><body><p>Closed today.</p></body></html>", "Closed today."),
    (f"<body><main><p>{LONG}</p><section class='comments'><p>{LONG}</p></section></main></body>", LONG)])
def test_blocks_are_judged_by_their_section(page, text):
    assert html_text.train().extract(page) == text


def test_unseen_layouts(spark):
    """Layouts made up for the test, with names and nesting that the example pages lack, by words kept and lost."""
    pick, right, kept, wanted = random.Random(8), 0, 0, 0
    frames = ["<body><div id='masthead'><a>{o}</a></div><div id='primary'><div class='post-content'><h1>{m}</h1><p>{m}</p><ol><li>{m}</li></ol></div></div><div id='comments'><ol><li><p>{o}</p></li></ol></div></body>",
              "<body><nav><a>{o}</a></nav><main><article class='hentry'><header><h1>{m}</h1></header><p>{m}</p><p>{m}</p></article><aside class='more'><h3>{o}</h3><p>{o}</p></aside></main><footer><div><p>{o}</p></div></footer></body>",
              "<body><div class='site-header'><p>{o}</p></div><div class='article-text'><p>{m}</p><blockquote>{m}</blockquote><p>{m}</p></div><div class='social share-links'><span>{o}</span></div><div class='related-posts'><ul><li><a>{o}</a></li></ul></div></body>",
              "<body><h1>{m}</h1><p>{m}</p><p>{m}</p><section class='newsletter-signup'><p>{o}</p></section><footer>{o}</footer></body>"]
    for i in range(200):
        number = iter(range(1000))
        page = re.sub(r"{(.)}", lambda m: " ".join(f"{m[1]}{next(number)}" for _ in range(pick.choice((2, 8, 40)))), frames[i % 4])
        got, want = Counter(html_text.train().extract(page).split()), Counter(re.findall(r"m\d+", page))
        right, kept, wanted = right + (got & want).total(), kept + got.total(), wanted + want.total()
    assert right / kept >= 0.9 and right / wanted >= 0.9, (right / kept, right / wanted)


@pytest.mark.parametrize("piece", ["<p class='open>", "<div ", "<!x", "<p class='a<"])
def test_broken_markup_takes_time_in_proportion(piece):
    import time
    took = []
    for size in (100_000, 800_000):
        start = time.perf_counter()
        html_text.train().extract(piece * (size // len(piece)))
        took.append(time.perf_counter() - start)
    assert took[1] < 20 * took[0] + 0.2


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "<p>Hi there.</p>", "old")] * 2, "page_id int, html string, text string")
    assert [tuple(r) for r in html_text.with_article_text(pages).collect()] == [(1, "Hi there.")] * 2
    assert html_text.with_article_text(pages.limit(0)).count() == 0


def test_page_probabilities_match_enumeration():
    from itertools import product
    page = html_text.parse("<div class=ad><p>some text here</p></div><article><p>more text</p></article>")
    model = html_text.train()
    n, total = len(page.parent), 0.0
    want = np.zeros(n)
    for labels in product((0, 1), repeat=n - 1):
        labels = (0, *labels)  # the page itself is not article text
        weight = np.exp(sum(model.leaning(page, i)[labels[page.parent[i]]] for i in range(1, n) if labels[i]))
        total += weight
        want += weight * np.array(labels)
    assert model.marginals(page) == pytest.approx(want / total)


def test_toxicity_is_learned(spark, none):
    pick = random.Random(1)
    calm, rude = [f"word{i}" for i in range(80)], ["foulword", "nastyword"]  # made-up insults
    rows = []
    for i in range(600):
        words = pick.choices(calm, k=30)
        if i % 4 == 0:
            words[3:3] = ["you", pick.choice(rude)]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    known = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = toxicity.train(known.where("doc_id < 400"), trees=5)
    scored = model.score(known.where("doc_id >= 400").unionAll(spark.createDataFrame([(-1, None, 0), (-2, "", 0)], known.schema))).collect()
    assert all(0 <= r.score <= 1 and (r.score >= 0.3) == bool(r.label) for r in scored)
    assert model.score(none).count() == 0
    assert {r.score for r in toxicity.train(known.where("label = 0")).score(known).select("score").distinct().collect()} == {0.0}


@pytest.mark.parametrize("calm_every", [2, 4])
def test_toxic_words_are_learned_where_most_texts_are_toxic(spark, calm_every):
    pick = random.Random(4)
    words, rude = [f"word{i}" for i in range(80)], ["foulword", "nastyword"]  # made-up insults
    rows = [(i, " ".join([*pick.choices(words, k=30), pick.choice(rude) if i % calm_every else "mildword"]), int(i % calm_every > 0)) for i in range(600)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = toxicity.train(known.where("doc_id < 400"), trees=5)
    assert {*rude} <= {*model.lexicon} and "mildword" not in model.lexicon
    assert all((r.score > 0.5) == bool(r.label) for r in model.score(known.where("doc_id >= 400")).collect())


def test_line_spread_equals_exact_counts_on_few_and_many_sites(spark):
    """Made-up lines on one to 200 sites, some on exactly the threshold, against sets of sites."""
    pick = random.Random(6)
    on = {f"line {i}": pick.sample(range(200), n) for i, n in enumerate([1, 2, 3, 4, 5, 6, 8, 20, 199, 200] * 4)}
    docs = [(s, "\n".join([f"own {s}", *(line for line, sites in on.items() if s in sites), "", "own too"]), f"site {s % 190}") for s in range(200)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string").repartition(4)
    got = {r.doc_id: (r.text, r.n) for r in lines.without_boilerplate(table, removed="n").collect()}
    on |= {"own too": list(range(200))}
    wide = {line: min(sites) for line, sites in on.items() if len({s % 190 for s in sites}) >= 4}
    for doc, text, _ in docs:
        kept = [line for line in text.split("\n") if wide.get(line, doc) == doc]
        assert got[doc] == ("\n".join(kept), len(text.split("\n")) - len(kept))
