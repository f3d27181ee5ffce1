"""Document operators against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from eventlens.llm import decontaminate, dedup, pieces, quality, queries, sharding, simhash, site_style, token_counts, token_files, toxicity
from eventlens.llm.samples import labelled_sample

SCHEMA = "doc_id bigint, text string, digest string, hits int"
#: Made-up texts: copies that differ in white space, near copies, empty, null and long ones, repeated and null ids.
LONG = "one two three four five six seven eight nine ten eleven twelve " * 300
ROWS = [
    (1, "the quick  brown fox", "x", 1), (2, "the quick\tbrown fox", None, 2), (2, "the quick\tbrown fox", None, 2), (3, "", "x", 3), (4, None, "x", 4),
    (None, "the quick brown fox", "x", 5), (None, None, None, None), (5, LONG, "x", 6), (6, LONG + " thirteen", "x", 7), (7, "Ünï <|endoftext|> 日本 'll", "x", 8),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_groups(docs, empty):
    groups = defaultdict(list)
    for i, text, *_ in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i))
        expected += [(i, ids[0], len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()) for n, i in enumerate(ids)]
    for support in (0.001, 0.4):
        assert sorted(map(tuple, dedup.exact_groups(docs, support=support).collect()), key=str) == sorted(expected, key=str)
    assert sorted(r.doc_id for r in dedup.drop_copies(docs).collect()) == [1, 3, 5, 6, 7]
    assert dedup.exact_groups(empty).count() == 0 and dedup.drop_copies(empty).columns == empty.columns


def test_feistel_permutation_and_shards(docs, empty):
    for n in (1, 2, 3, 17, 1000):
        places = sharding.permute(np.arange(n), n, seed=3)
        assert sorted(places) == list(range(n))
        assert (sharding.unpermute(places, n, seed=3) == np.arange(n)).all()
    rows = sharding.assign_shards(docs, 3).collect()
    assert len(rows) == len(ROWS)
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(3) for k in range((len(ROWS) + 2 - s) // 3)]
    assert sharding.assign_shards(empty, 3).count() == 0


def test_near_groups_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for k in rng.integers(0, 4, 300)]
    prints = np.unique(rng.choice(base, 300) ^ np.array(flips))
    root = {int(x): int(x) for x in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= 4:
                root[find(a)] = find(b)
    nodes = {x: i for i, x in enumerate(root)}
    least = defaultdict(lambda: 10**9)
    for x, i in nodes.items():
        least[find(x)] = min(least[find(x)], i)
    table = spark.createDataFrame([(int(np.uint64(x).astype(np.int64)), i) for x, i in nodes.items()], "fingerprint bigint, node bigint")
    for limit in (1000, 20):  # the second splits large files over several tasks
        found = {r.node: r.root for r in simhash.components(simhash._links(table, len(nodes), 4, limit)).collect()}
        assert {i: found.get(i, i) for i in nodes.values()} == {i: least[find(x)] for x, i in nodes.items()}


def test_near_groups_of_odd_rows(docs, empty):
    rows = {(r.doc_id, r.component_id) for r in simhash.near_groups(docs).collect()}
    assert {(1, 1), (2, 1), (None, 1), (3, 3), (4, 3), (None, 3), (5, 5), (6, 5)} <= rows
    assert simhash.near_groups(empty).count() == 0
    kept = [r.doc_id for r in simhash.drop_near_copies(docs).collect()]
    assert sorted(i for i in kept if i is not None) == [1, 3, 5, 7]


def test_near_copies_go_whatever_their_ids(spark):
    rows = [(None, LONG), (None, LONG + " thirteen"), (1, "a b c d e f"), (2, "a b c d e f"), (1, "quite another text of its own"), (2, "and a third one, unlike both")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:5]) for r in kept) == [(0, "one t"), (1, "a b c"), (1, "quite"), (2, "and a")]


def test_fingerprint_is_a_majority_vote():
    words = "A b c d e f b c d e".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b" A b\tc d e f b c\nd e ") % 2**64 == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_items_are_found(spark, docs, empty, block_bytes):
    items = [(10, "two three four five six seven eight nine ten eleven twelve"), (11, "Quick, BROWN"), (12, None), (13, "..."), (11, "Quick, BROWN")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.f.n_hit, tuple(r.f["items"])) for r in decontaminate.find_items(docs, benchmark, "f", block_bytes=block_bytes).collect()}
    assert {(1, 2, ("11",)), (3, 0, ()), (4, 0, ()), (5, 3300, ("10",))} <= found
    clean = decontaminate.without_spans(docs.where("doc_id = 1"), benchmark, block_bytes=block_bytes).first()
    assert clean.text == "the  fox" and clean.hits == 1
    assert {r.doc_id for r in decontaminate.without_contaminated(docs, benchmark).collect()} == {3, 4, None, 7}
    assert decontaminate.find_items(empty, benchmark, "f").count() == 0


def test_prefix_counts_equal_the_library():
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(open(path, encoding="utf-8").read())
    parts = ["the", "'ll", "'", "r", " ", "  ", "\n", " \n", "\t", "é", "日本", "12", "..", "<|endoftext|>", "<|end", "\xa0", "\x1c", "x" * 20, " The"]
    rng = np.random.default_rng(1)
    for _ in range(400):
        text = "".join(rng.choice(parts, rng.integers(0, 8)))
        expected = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert counter.counts(text).tolist() == expected and counter.count(text) == expected[-1], text
        assert expected[counter.fit(text, 3)] <= 3


def test_segmentations_equal_the_search_over_the_whole_lattice(docs, empty):
    model = tokenizer("piece_bpe_32k.model")
    segmenter = pieces.Segmenter(pieces.read_vocabulary(model), 3)
    rng = np.random.default_rng(2)
    for _ in range(300):
        text = "".join(rng.choice(["a", "the", "in", " ", "  ", "\n", "é", "ing", " and", "▂", "\0a"], rng.integers(1, 7)))
        whole = segmenter.lattice_paths(pieces.SPACE + text.replace(" ", pieces.SPACE))
        found = segmenter.segmentations(text)
        assert [round(s, 6) for s, _ in found] == [round(s, 6) for s, _ in whole], text
        assert pieces.joined(np.frombuffer(found[0][1], np.int32), segmenter.texts) == text
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = pieces.segment(docs, model, "s", 2).collect()
    assert all(r.s.round_trip and r.s.ids == library.encode(r.text or "") for r in found)
    assert pieces.segment(empty, model, "s").count() == 0


def test_words_searched_together_equal_those_searched_alone():
    segmenter = pieces.Segmenter(pieces.read_vocabulary(tokenizer("piece_bpe_32k.model")), 2)
    rng = np.random.default_rng(3)
    letters = [*"aeiourstn", "th", "ing", "\n", "é", "日", "😀", pieces.SPACE]
    words = ["a", "\n", *("".join(rng.choice(letters, rng.integers(1, 16))) for _ in range(2000))]
    found = segmenter._tree.best_paths(words)
    assert all(f == segmenter._best_path(w) for f, w in zip(found, words) if f)
    assert all(f or not w.isascii() for f, w in zip(found, words) if "\n" not in w) and any(f is None for f in found)
    texts = [" ".join(words[i : i + 90]) for i in range(0, len(words), 90)] + ["", "x" * 100]
    assert segmenter.all_segmentations(texts) == [segmenter.segmentations(t) for t in texts]


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    manifest = token_files.write_token_files(docs, path, str(tmp_path), end_id=1)
    found = sorted(token_files.read_token_files(spark, manifest).collect(), key=lambda r: r.start)
    expected = sorted(((i, len(library.encode(t or "", add_special_tokens=False).ids) + 1) for i, t, *_ in ROWS), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in found] == [i for i, _ in expected]
    assert sorted((str(r.doc_id), r.n_tokens) for r in found) == sorted((str(i), n) for i, n in expected)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, path, str(tmp_path), 1)).count() == 0


def test_main_text(spark):
    page = (
        "<html><head><title>t</title><script>if (a < b) x('</p>')</script></head><body><nav><p>Menu</nav><div class='site-notice'>Cookies</div>"
        "<article><h1>A &amp; B</h1><p>One<br>two <b>bold<p>Three&nbsp;  four</p><div class=comments><p>First!</div></article><footer>&copy;</footer>"
    )
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "", ""), (4, "x", "<p>plain <i>text</i>")]
    got = {r.page_id: r.text for r in site_style.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"), "text").collect()}
    assert got == {1: "A & B\nOne two bold\nThree four", 2: "", 3: "", 4: "plain text"}


def test_repeated_blocks_lose_importance(spark):
    pages = [(i, "http://a.example/", f"<div><p>Story {i} of many</p></div><div><span>Same on every page</span></div>") for i in range(30)]
    got = site_style.main_text(spark.createDataFrame(pages, "page_id int, url string, html string"), "text").collect()
    assert {r.text for r in got} == {f"Story {i} of many" for i in range(30)}


def main_texts(spark, htmls: list[str]) -> list[str]:
    """The main texts of the pages of one site."""
    rows = [(i, "http://a.example/", html) for i, html in enumerate(htmls)]
    got = site_style.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"), "text").collect()
    return [r.text for r in sorted(got)]


def test_one_page_does_not_decide_for_its_site(spark):
    pages = [f"<div class=content><p>Story {i} of many</p></div>" for i in range(12)]
    front = "<article>A card</article>" + pages.pop()
    assert main_texts(spark, [*pages, front]) == [*(f"Story {i} of many" for i in range(11)), "A card\nStory 11 of many"]


def test_each_block_has_its_own_role(spark):
    shared = [f"<article><p><span class=share>Share</span>Story {i}</p><p>and more of {i}</p><p hidden>Draft</p></article>" for i in range(8)]
    assert main_texts(spark, shared) == [f"Story {i}\nand more of {i}" for i in range(8)]
    assert main_texts(spark, [s.replace("article>", "div>") for s in shared]) == [f"Story {i}\nand more of {i}" for i in range(8)]


def test_repeated_notice_within_content_is_removed(spark):
    pages = [f"<article><p>Story {i}</p><div>Same on every page</div></article>" for i in range(12)]
    assert main_texts(spark, pages) == [f"Story {i}" for i in range(12)]
    assert main_texts(spark, pages[:1] * 12) == ["Story 0\nSame on every page"] * 12


def test_headings_and_short_answers_stay_in_the_article(spark):
    recipes = [f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>{i} eggs</ul><h2>Method</h2><p>Stir {i} times.</p></article>" for i in range(40)]
    assert main_texts(spark, recipes) == [f"Dish {i}\nIngredients\n{i} eggs\nMethod\nStir {i} times." for i in range(40)]
    answers = [f"<main><h1>Is {i} even?</h1><div class=answer>{'No' if i % 2 else 'Yes'}</div><h3>Subscribe</h3><p>Get our letter</p></main>" for i in range(40)]
    assert main_texts(spark, answers) == [f"Is {i} even?\n{'No' if i % 2 else 'Yes'}" for i in range(40)]


def test_whole_class_names_mark_furniture(spark):
    page = (
        "<article><p class='ad-hoc note'>An ad-hoc rule</p><section class=related-work>Earlier papers</section><section class=discussion>We discuss</section>"
        "<div class=ad-slot>Buy</div><div class='related-posts'>More</div><div id=siteNotice>Cookies</div><ul class=discussion><li>First!</ul></article>"
    )
    assert main_texts(spark, [page]) == ["An ad-hoc rule\nEarlier papers\nWe discuss"]


def test_pages_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id int, url string, html string, removed int, host int")
    assert site_style.main_text(pages, "text").collect() == []


@pytest.mark.parametrize("n", [2, 4])
def test_small_sites_lose_their_menus(spark, n):
    pages = [f"<ul><li>Home</li><li>About</li></ul><div><p>Story {i}</p></div>" for i in range(n)]
    assert main_texts(spark, pages) == [f"Story {i}" for i in range(n)]


def test_classifiers_learn_from_document_labels():
    # Made-up sentences; "grok" stands for an offensive word.
    rng = np.random.default_rng(3)
    words = np.array(["sun", "tree", "house", "river", "stone", "cloud", "bread", "light"])
    y = np.arange(200) % 2
    texts = [". ".join(" ".join(rng.choice(words, 6)) + (" grok" if t and s == 2 else "") for s in range(5)) for t in y]
    model = toxicity.fit(texts[:150], y[:150])
    scores = model.score(pa.array([*texts[150:], None, ""]))
    assert ((scores[:-2] >= 0.5) == y[150:]).all() and (scores[-2:] == 0).all()
    worst = model.worst(pa.array(["sun tree. you grok. river"]), 0.5)
    assert [(s["start"], s["end"]) for s in worst[0]] == [(10, 18)]
    noisy = [t.upper().replace(" ", "!! ") if label == 0 else t for t, label in zip(texts, y)]
    judge = quality.fit(noisy[:150], y[:150], 0.5)
    assert ((judge.score([t.encode() for t in noisy[150:]]) >= 0.5) == y[150:]).all()
    assert 0 <= judge.score([b""])[0] <= 1


def test_long_labelled_documents_take_part_whole(spark):
    docs = spark.createDataFrame([(i, f"{i} " + "word " * 10_000) for i in range(6)], "doc_id int, text string")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    texts, y = labelled_sample(docs, labels, "toxic", 3, toxicity.SAMPLE_BYTES)
    assert len(texts) == 6 and y.sum() == 3 and all(len(t) > 50_000 for t in texts)
    texts, y = labelled_sample(docs, labels, "toxic", 3, 110_000)
    assert len(texts) == 4 and y.sum() == 2


def test_one_huge_text_leaves_the_sample_in_place(spark):
    docs = spark.createDataFrame([(i, f"{i} " + "word " * (20_000 if i == 5 else 10)) for i in range(40)], "doc_id int, text string")
    texts, y = labelled_sample(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"), "toxic", 20, 100_010)
    assert len(texts) == 39 and y.sum() == 19


def test_fitting_toxicity_takes_little_memory():
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 5000, 20_000)) for _ in range(160)]
    tracemalloc.start()
    try:
        toxicity.fit(texts, np.arange(160) % 2, steps=1)
        assert tracemalloc.get_traced_memory()[1] < 45 * 160 * 20_000
    finally:
        tracemalloc.stop()


def test_length_alone_is_not_toxic():
    # Made-up sentences; "grok" stands for an offensive word.
    rng = np.random.default_rng(7)
    words = np.array(["sun", "tree", "house", "river", "stone", "cloud", "bread", "light"])
    y = np.arange(200) % 2
    model = toxicity.fit([". ".join(" ".join(rng.choice(words, 6)) + (" grok" if t and s == 2 else "") for s in range(5)) for t in y], y)
    long = ". ".join(" ".join(rng.choice(words, 6)) for _ in range(20_000))
    scores = model.score(pa.array([long, long + ". you grok"]))
    assert scores[0] < 0.5 <= scores[1]


def test_held_out_labels_change_no_score(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(rng.choice(["sun", "tree", "house"], 8)) + (". grok" if i % 2 else ".")) for i in range(60)] + [(60, None), (61, "")]
    scores = []
    for n, flip in enumerate((0, 1)):
        spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/{n}/documents.parquet")
        labels = [(i, (i + flip * (zlib.crc32(str(i).encode()) % 5 == 0)) % 2) for i, _ in rows]
        spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/{n}/labels.parquet")
        scores.append(sorted(queries.document_toxicity(spark, f"{tmp_path}/{n}").collect()))
    assert scores[0] == scores[1] and len(scores[0]) == 62
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in scores[0])


def test_dictionary_reaches_the_end_of_every_text():
    texts = [b"%04d" % i + b"x" * 5000 + b"end%04d" % i for i in range(1000)]
    known = quality._dictionary(texts)
    assert len(known) <= quality.DICTIONARY_BYTES and all(t[:4] in known and t[-7:] in known for t in texts)
    assert quality._dictionary(texts[:3]) == b"\n".join(texts[:3])
