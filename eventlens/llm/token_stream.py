"""BPE encoding and decoding as streams, in memory that does not grow with the text.

BPE merges the pair of lowest rank first, so in principle the end of a word can
change its first token. But an influence from the right travels left only by
merges of ever higher rank, each of which moves it by one token. The longest such
chain in the merge list bounds how far it gets: the *lookahead*. Tokens that end
at least that far before the last symbol read are final, whatever follows. So a
long word is merged window by window, and each window gives out its stable tokens.

Decoding goes the other way with a small state machine: it turns tokens into
bytes, and bytes into text as soon as they complete a character.
"""

from __future__ import annotations

import codecs
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import prepare_workers

#: Words whose ids are kept in each Python process.
KEPT_WORDS = 700_000
#: Words up to this many characters are kept.
KEPT_LENGTH = 40
#: Token ids decoded at a time.
DECODED_IDS = 1 << 16


class Merger:
    """Merges symbols into tokens under a merge list in order of use.

    ``merges`` are pairs of tokens by rank. Each token is made by one merge, before any merge
    that uses it; other lists raise ``ValueError``.
    """

    def __init__(self, merges: Iterable[tuple[str, str]], ids: dict[str, int], suffix: str = ""):
        self._ids, self._suffix = ids, suffix
        pairs = list(map(tuple, merges))
        self._lengths = {i: len(token) - len(suffix) * (suffix != "" and token.endswith(suffix)) for token, i in ids.items()}
        self._made = [ids[x + y] for x, y in pairs]
        self._ranks = {ids[x] << 32 | ids[y]: rank for rank, (x, y) in enumerate(pairs)}
        self.lookahead = self._sufficient_lookahead([(ids[x], ids[y]) for x, y in pairs])
        #: Symbols merged at a time in long words; a window takes in the longest token at least.
        self.window = max([self.lookahead, *self._lengths.values()])

    def _sufficient_lookahead(self, pairs: list[tuple[int, int]]) -> int:
        """How many symbols to the left an unknown continuation can change tokens.

        A merge of ``x`` and ``y`` carries the influence from the start of ``y`` to the
        start of ``x``. Before it, a merge of lower rank must have brought it to the
        start of ``y``, and its left part is ``y`` or what ``y`` begins with.
        """
        first_part: dict[int, int] = {}
        used: set[int] = set()
        reach: dict[int, int] = {}
        for (x, y), made in zip(pairs, self._made):
            if made in first_part or made in used:
                raise ValueError("the merge list is not in order of use")
            used.update((x, y))
            before, start = 0, y
            while start is not None:
                before = max(before, reach.get(start, 0))
                start = first_part.get(start)
            reach[x] = max(reach.get(x, 0), before + self._lengths[x])
            first_part[made] = x
        return max(reach.values(), default=0)

    def _merge(self, tokens: list[int]) -> list[int]:
        """``tokens`` merged as far as possible, lowest rank first, leftmost first."""
        rank_of, made, none = self._ranks.get, self._made, len(self._made)
        ranks = [rank_of(x << 32 | y, none) for x, y in zip(tokens, tokens[1:])]
        while ranks and (rank := min(ranks)) < none:
            i = ranks.index(rank)
            token = tokens[i] = made[rank]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(tokens[i - 1] << 32 | token, none)
            if i < len(ranks):
                ranks[i] = rank_of(token << 32 | tokens[i + 1], none)
        return tokens

    def word(self, symbols: str) -> list[int]:
        """The token ids of a short word. Symbols without an id are left out."""
        ids = self._ids
        return self._merge([ids[s] for s in (*symbols[:-1], symbols[-1:] + self._suffix) if s in ids])

    def stream(self, symbols: Iterable[str]) -> Iterator[int]:
        """The token ids of a word of any length, given out as soon as they are stable.

        At most ``lookahead + window + 1`` symbols are held at a time.
        """
        known = (s for s in symbols if s in self._ids)
        held = ""
        while len(held := held + "".join(islice(known, self.lookahead + self.window + 1 - len(held)))) > self.lookahead + self.window:
            done = 0
            for token in self._merge([self._ids[s] for s in held[:-1]]):
                if done + self._lengths[token] > self.window:
                    break
                done += self._lengths[token]
                yield token
            held = held[done:]
        yield from self.word(held)


class StreamEncoder:
    """Encodes texts as a ``tokenizers`` BPE file does, without added special tokens."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback") or model.get("unk_token"):
            raise ValueError("only plain BPE models are supported")
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merger = Merger(merges, model["vocab"], model.get("end_of_word_suffix") or "")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        self._kept: dict[str, bytes] = {}
        # If white space is dropped and always parts tokens, texts are encoded word by word.
        self._by_word = self._pieces("q \t\n q") == ["q", "q"]
        # Plain words, perhaps before a comma or a full stop, then need no normalising if letters are only lower-cased.
        self._direct = self._by_word and all(self._pieces(f"Qz{end}") == ["qz", *end] for end in ("", ",", "."))

    def _pieces(self, text: str) -> list[str]:
        parts = self._tokenizer
        plain = parts.normalizer.normalize_str(text) if parts.normalizer else text
        return [piece for piece, _ in parts.pre_tokenizer.pre_tokenize_str(plain)] if parts.pre_tokenizer else [plain]

    def _encode(self, text: str) -> bytes:
        letters = text[:-1] if text[-1:] in (",", ".") else text
        ids = array("I")
        if self._direct and len(letters) <= KEPT_LENGTH and letters.isascii() and letters.isalpha():
            ids.extend(self.merger.word(letters.lower()))
            if len(letters) < len(text):
                ids.extend(self.merger.word(text[-1]))
            return ids.tobytes()
        for part in self._at_special.split(text) if self._at_special else [text]:
            if part in self._special:
                ids.append(self._special[part])
            elif part:
                for piece in self._pieces(part):
                    ids.extend(self.merger.word(piece) if len(piece) <= KEPT_LENGTH else self.merger.stream(piece))
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as unsigned little-endian 32-bit numbers."""
        if not self._by_word:
            return self._encode(text)
        words, kept = text.replace("\n", " ").split(" "), self._kept
        if len(kept) > KEPT_WORDS:
            kept.clear()
        new = {word: self._encode(word) for word in set(words).difference(kept)}
        kept.update((word, ids) for word, ids in new.items() if len(word) <= KEPT_LENGTH)
        if any(len(word) > KEPT_LENGTH for word in new):
            return b"".join(new[w] if w in new else kept[w] for w in words)
        return b"".join(map(kept.__getitem__, words))


class StreamDecoder:
    """Turns the ids of one text back into text, part by part, as a ``tokenizers`` file does.

    With the file's byte-level decoder, tokens stand for bytes. A character cut between tokens
    is held back until it is complete; broken ones become U+FFFD. Files without a
    decoder give the tokens' names with spaces between them.
    """

    def __init__(self, names: dict[int, bytes], gap: bytes):
        self._names, self._gap = names, gap
        self._text = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    @staticmethod
    def read(tokenizer_json: str) -> tuple[dict[int, bytes], bytes]:
        """The bytes of each token and what goes between tokens."""
        spec = json.loads(tokenizer_json)
        names = spec["model"]["vocab"].items()
        added = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
        if not spec.get("decoder"):
            return {i: name.encode() for name, i in names} | added, b" "
        if spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("only byte-level decoders are supported")
        # Printable characters stand for themselves as bytes; the other bytes are numbered from 256 on.
        plain = {b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()}
        byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - plain))}
        return {i: bytes(byte_of[c] for c in name) for name, i in names if byte_of.keys() >= set(name)} | added, b""

    def feed(self, ids: Iterable[int]) -> str:
        """The text that these further ids complete; unknown ids are left out."""
        names = self._names
        parts = [names[i] for i in ids if i in names]
        if not parts:
            return ""
        lead = self._gap if self._begun else b""
        self._begun = True
        return self._text.decode(lead + self._gap.join(parts))

    def finish(self) -> str:
        """What is left of an incomplete character."""
        return self._text.decode(b"", True)


_loaded: dict[tuple, object] = {}


def _once(spec, kind):
    """What ``kind`` makes of a broadcast tokenizer, kept while the Python process lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = kind, id(spec)
    if key not in _loaded:
        _loaded[key] = kind(spec.value)
    return _loaded[key]


def _broadcast(df: DataFrame, tokenizer_path: str):
    prepare_workers(df.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encoded(docs: DataFrame, tokenizer_path: str, out: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the token ids of each whole text in the binary column ``out``.

    The ids are unsigned little-endian 32-bit numbers. Null texts count as
    empty and give no ids. A column named ``out`` is replaced. An empty table stays empty.
    """
    spec = _broadcast(docs, tokenizer_path)

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        encode = _once(spec, StreamEncoder).encode
        return pa.array([encode(t.as_py()) for t in pc.fill_null(texts, "")], pa.binary())

    return docs.withColumn(out, run(text_col))


def decoded(tokens: DataFrame, tokenizer_path: str, out: str, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with the text of the ids in ``ids_col`` (see :func:`encoded`) in column ``out``; null counts as no ids."""
    spec = _broadcast(tokens, tokenizer_path)

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([_decode(*_once(spec, StreamDecoder.read), ids.as_py() or b"") for ids in column], pa.string())

    return tokens.withColumn(out, run(ids_col))


def _decode(names: dict[int, bytes], gap: bytes, packed: bytes) -> str:
    machine, ids = StreamDecoder(names, gap), memoryview(packed).cast("I")
    parts = [machine.feed(ids[at : at + DECODED_IDS]) for at in range(0, len(ids), DECODED_IDS)]
    return "".join(parts) + machine.finish()


def n_ids(ids: Column) -> Column:
    """The number of ids in a column made by :func:`encoded`."""
    return F.floor(F.octet_length(ids) / 4).cast("bigint")
