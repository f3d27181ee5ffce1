"""Word operators against brute-force versions and the tokenizers library, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import phrases, spelling, token_stream

SCHEMA = "doc_id bigint, text string, lang string, ids int"
PARTS = [
    "the", "'ll", "'s", "'", "r", " ", "  ", "\n", " \n", "\t", "é", "É", "日本", "12", "..", "<|endoftext|>", "<|end", "\xa0", "\x1c", "x" * 50, " The", "ΑΣ",
    "é", "가", "​", "ﬁ", "😀", ",",
]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_streamed_tokens_equal_the_library(name):
    from tokenizers import Tokenizer

    library, spec = Tokenizer.from_file(tokenizer(name)), open(tokenizer(name), encoding="utf-8").read()
    encoder, names = token_stream.StreamEncoder(spec), token_stream.StreamDecoder.read(spec)
    rng = random.Random(1)

    def decode(ids):
        machine = token_stream.StreamDecoder(*names)
        return "".join(machine.feed([i]) for i in ids) + machine.finish()

    for _ in range(800):
        text = "".join(rng.choices(PARTS, k=rng.randrange(9)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text
        for some in (ids, ids[1:3]):
            assert decode(some) == library.decode(some, skip_special_tokens=False)
    encoder.merger.window = 130
    for letters in ("a", "ab", "thean", "etaoinshr", "-=", "é"):
        word = "".join(rng.choices(letters, k=3000))
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_lookahead_of_a_small_merge_list():
    # "abc": c decides whether b is free for a. "zab" then decides on z too.
    ids = {t: i for i, t in enumerate(["a", "b", "c", "z", "bc", "ab", "za"])}
    assert token_stream.Merger([("b", "c"), ("a", "b"), ("z", "a")], ids).lookahead == 3
    with pytest.raises(ValueError):
        token_stream.Merger([("ab", "c"), ("a", "b")], {t: i for i, t in enumerate(["a", "b", "c", "ab", "abc"])})


def test_encoded_columns(spark):
    rows = [(1, "One two", None, 5), (1, None, "x", 5), (None, "", "x", None), (2, "word " * 30_000, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = token_stream.decoded(token_stream.encoded(docs, tokenizer("byte_bpe_50k.json"), "ids"), tokenizer("byte_bpe_50k.json"), "again")
    got = found.withColumn("n", token_stream.n_ids(found.ids)).collect()
    assert [r.again for r in got] == [r[1] or "" for r in rows] and [r.n for r in got] == [2, 0, 0, 30_001]
    assert token_stream.encoded(docs.limit(0), tokenizer("byte_bpe_50k.json"), "ids").count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 7))): rng.choice([1, 5, 6, 25, 30, 200]) for _ in range(400)}
    neighbours = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if near(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    form = {}
    for w, around in neighbours.items():
        best = min(around, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(neighbours[w]), words[form[w]] if form[w] else None) for w, n in words.items()}
    table = spark.createDataFrame(list(words.items()), "word string, n bigint")
    found = spelling.variants(table).collect()
    assert len(found) == len(words) and set(map(tuple, found)) == expected
    assert spelling.variants(table.limit(0)).count() == 0


def test_word_counts(spark):
    texts = ["Éclair ÉCLAIR éclair, abcdef_ABCDEF abcde", None, "", "naïveté×3 " * 3]
    docs = spark.createDataFrame([(1, t, None, None) for t in texts], SCHEMA)
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == {"Éclair": 2, "éclair": 1, "abcdef": 2, "naïveté×": 3}
    assert [r.word for r in spelling.corpus_variants(docs, min_count=3).collect()] == ["naïveté×"]


def brute_collocations(rows, min_count, top):
    totals, f = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    inside = {}
    for p, a in candidates.items():
        for i in range(1, len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p) - 1:
                    inside[p[0], *p[i:j]] = max(a, inside.get((p[0], *p[i:j]), 0))
    found = {}
    for p, a in candidates.items():
        if inside.get(p, -1) < a:
            n = totals[p[0]]
            score, k = min((1000 * a * n // (f[p[: k + 1]] * f[p[0], *p[k + 1 :]]), k) for k in range(1, len(p) - 1))
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), f[p[: k + 1]], f[p[0], *p[k + 1 :]], n))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n, -score)
        for lang, some in found.items() for rank, (score, a, phrase, left, right, n) in enumerate(sorted(some)[:top], 1)
    }


@pytest.mark.parametrize("block_bytes", [1 << 22, 200])
def test_collocations_match_brute_force(spark, monkeypatch, block_bytes):
    rng = random.Random(3)
    parts = ["in", "In", "order", "to", "é", "new york", "new\tYork  city", "a", "b", ".", ",", "\n", " \r\n", "x\xa0y"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randrange(60))), rng.choice(["en", None, "und", "dé"]), 0) for i in range(120)]
    rows += [(None, None, "en", None), (1, "", None, None), (1, "...", "xx", 1), (2, "a b " * 400, "en", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    expected = brute_collocations(rows, 8, 40)
    found = phrases.collocations(docs, min_count=8, top=40).collect()
    assert len(found) == len(expected) > 80 and set(map(tuple, found)) == expected
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_colliding_fingerprints_do_not_change_counts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=40)), "en", 0) for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    exact = sorted(phrases.phrase_counts(docs, 5).collect())
    assert sorted(phrases.phrase_counts(docs, 5, bits=6).collect()) == exact and len(exact) > 100


def test_long_texts_take_little_memory():
    rng = random.Random(5)
    text = " ".join(rng.choices(["a", "to", "new", "york", "order.", "é"], k=1_500_000))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    tracemalloc.start()
    try:
        words = 0
        for block in phrases._blocks(iter([batch]), 64):
            block.sequences(3)
            words += len(np.unique(block.word_numbers)) > 0 and len(block.starts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 1_500_000 and peak < 200 << 20
