"""N-best segmentation of texts into SentencePiece pieces, and decoding.

All ways to cut a text into pieces of the vocabulary form a lattice. A forward
Viterbi pass finds the best score of every prefix. These scores are
exact estimates of what remains for an A* search that runs backwards from the end, which therefore yields
complete segmentations in order of score.

No piece crosses the start of a word. So the forward pass runs once per distinct word, for many
words at once, and its result is kept: the best path and what the next one would lose. The runners-up
of a whole text differ from its best segmentation in the few words where that loss is
least, and only these are searched.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections import Counter
from itertools import accumulate
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import prepare_workers


SPACE = "▁"
#: Words whose segmentations are kept in each Python process.
KEPT_WORDS = 350_000
#: Longer words are searched one by one, shorter ones together.
SHORT_WORD = 32
#: Only words of the characters that most pieces hold are searched together.
COMMON_CHARACTERS = 256
#: Words that are searched together at most, so that their lattices stay in the processor's cache.
WORDS_AT_ONCE = 1 << 14
#: A character outside the vocabulary scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Stands for every character outside the vocabulary. Unicode assigns no character to it.
UNKNOWN = "\uffff"

SEGMENTATIONS = "struct<ids:array<int>,paths:array<struct<score:double,ids:array<int>>>,round_trip:boolean>"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def read_vocabulary(model_path: str) -> tuple[list[str], list[float], list[int]]:
    """Pieces, log weights and, for byte pieces, byte values (else -1) of a SentencePiece model file.

    A unigram model stores log probabilities. A BPE model stores merge ranks
    instead, which Zipf's law turns into log probabilities up to a constant.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    usable = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
    pieces = [model.id_to_piece(i) if usable[i] else "" for i in ids]
    values = [int(pieces[i][3:5], 16) if model.is_byte(i) else -1 for i in ids]
    scores = [model.get_score(i) for i in ids]
    plain = [s for s, p, v in zip(scores, pieces, values) if p and v < 0]
    if all(s == int(s) for s in plain):
        norm = math.log(sum(1 / (2 - s) for s in plain))
        scores = [-math.log(2 - min(s, 0.0)) - norm for s in scores]
    return pieces, scores, values


class PieceTree:
    """The pieces as a tree of characters, in which many words find their best paths together."""

    def __init__(self, own: dict[str, tuple[float, int]]):
        common = [c for c, _ in Counter(c for p in own for c in set(p)).most_common() if c in own][: COMMON_CHARACTERS - 1]
        self._codes = np.zeros(0x110000, np.uint8)  # 0 for all other characters
        self._codes[[*map(ord, common)]] = np.arange(1, len(common) + 1)
        pieces = {p: v for p, v in own.items() if set(p) <= set(common)}
        inner = {"", *(p[:n] for p in pieces for n in range(1, len(p)))}
        nodes = {start: i for i, start in enumerate([*sorted(inner), *sorted(pieces.keys() - inner)], 1)}
        #: By node and character the next node, 0 if there is none. Nodes after the last row are ends of pieces only.
        self._next = np.zeros((len(inner) + 1, COMMON_CHARACTERS), np.int32)
        for start, node in nodes.items():
            if start:
                self._next[nodes[start[:-1]], self._codes[ord(start[-1])]] = node
        self._weights, self._ids = np.full(len(nodes) + 1, -np.inf), np.zeros(len(nodes) + 1, np.int32)
        for p, (weight, i) in pieces.items():
            self._weights[nodes[p]], self._ids[nodes[p]] = weight, i

    def best_paths(self, words: list[str]) -> list[tuple[float, bytes, float] | None]:
        """As :meth:`Segmenter._best_path` for each word of one character or more; None where a character is too rare."""
        n, sizes = len(words), np.array([*map(len, words)])
        longest = int(sizes.max())
        codes = np.zeros((longest, n), np.uint8)
        flat = self._codes[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        word = np.repeat(np.arange(n), sizes)
        codes[np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes), word] = flat
        known = np.ones(n, bool)
        known[word[flat == 0]] = False
        # By end and word: the best score, the runner-up, and the length and id of the last piece.
        best, second = np.full((2, longest + 1, n), -np.inf)
        best[0] = 0
        length, last = np.zeros((2, longest + 1, n), np.int32)
        for start in range(longest):
            at = np.flatnonzero(known & (sizes > start))
            node = np.ones(len(at), np.int32)
            for end in range(start + 1, longest + 1):
                node = self._next[node, codes[end - 1, at]]
                found = np.flatnonzero(node)
                at, node = at[found], node[found]
                weight = self._weights[node]
                whole = np.flatnonzero(weight > -np.inf)
                ends, piece, weight = at[whole], node[whole], weight[whole]
                score, top = best[start, ends] + weight, best[end, ends]
                better = score > top  # of equal scores the longest piece wins, which comes first
                second[end, ends] = np.where(better, np.maximum(second[start, ends] + weight, top), np.maximum(second[end, ends], score))
                ends, piece = ends[better], piece[better]
                best[end, ends], length[end, ends], last[end, ends] = score[better], end - start, self._ids[piece]
                more = np.flatnonzero(node < len(self._next))
                at, node = at[more], node[more]
                if not len(at):
                    break
        ids, count = np.zeros((n, longest), np.int32), np.zeros(n, np.int64)
        at, ends = np.flatnonzero(known), sizes[known]
        while len(at):
            count[at] += 1
            ids[at, longest - count[at]] = last[ends, at]
            ends = ends - length[ends, at]
            at, ends = at[ends > 0], ends[ends > 0]
        raw, row = ids.tobytes(), 4 * longest
        every = np.arange(n)
        top = best[sizes, every]
        with np.errstate(invalid="ignore"):
            loss = top - second[sizes, every]
        return [
            (score, raw[i * row - 4 * c : i * row], lost) if c else None
            for i, (score, c, lost) in enumerate(zip(top.tolist(), count.tolist(), loss.tolist()), 1)
        ]


class Segmenter:
    """Finds the ``n_best`` segmentations of texts."""

    def __init__(self, vocabulary: tuple[list[str], list[float], list[int]], n_best: int = 1):
        pieces, weights, values = vocabulary
        self.n_best = n_best
        self.texts = piece_texts(vocabulary)
        own = {p: (w, i) for i, (p, w, v) in enumerate(zip(pieces, weights, values)) if p and v < 0}
        #: Weight and id of each piece; None for what only begins longer pieces.
        self._pieces: dict[str, tuple[float, int] | None] = {p[:n]: None for p in own for n in range(1, len(p))} | own
        self._byte_ids = {v: i for i, v in enumerate(values) if v >= 0}
        self._unknown = (min(w for w, _ in own.values()) - UNKNOWN_PENALTY, -1)
        self._single = frozenset(p for p in own if len(p) == 1)
        #: Finds the pieces that end at each character, the longest first, as length, weight and id.
        self._ends = ahocorasick.Automaton()
        for p, (w, i) in own.items():
            self._ends.add_word(p, (len(p), w, i))
        self._ends.add_word(UNKNOWN, (1, *self._unknown))
        self._ends.make_automaton()
        self._tree = PieceTree(own)
        self._cut_at_line_ends = not any("\n" in p for p in own)
        self._kept: dict[str, tuple[float, bytes, float]] = {}

    def lattice_paths(self, text: str) -> list[tuple[float, bytes]]:
        """Score and ids (32-bit, as bytes) of the best segmentations of a short text, best first."""
        size, none, known = len(text), -math.inf, self._pieces
        best = [0.0] + [none] * size
        into: list[list[tuple[int, tuple[float, int]]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            here = best[start]
            for end in range(start + 1, size + 1):
                piece = known.get(text[start:end], none)
                if piece is none or piece is None:
                    if end == start + 1:
                        into[end].append((start, self._unknown))
                        best[end] = max(best[end], here + self._unknown[0])
                    if piece is none:
                        break
                    continue
                into[end].append((start, piece))
                if here + piece[0] > best[end]:
                    best[end] = here + piece[0]
        paths, order = [], 0
        heap: list = [(-best[size], 0, size, 0.0, None)]
        while heap and len(paths) < self.n_best:
            _, _, at, done, tail = heapq.heappop(heap)
            if at == 0:
                paths.append((done, self._ids(text, tail)))
                continue
            for start, (weight, piece) in into[at]:
                order += 1
                heapq.heappush(heap, (-(best[start] + weight + done), order, start, done + weight, (start, piece, tail)))
        return paths

    def _ids(self, text: str, step) -> bytes:
        ids: list[int] = []
        while step:
            start, piece, step = step
            ids += [piece] if piece >= 0 else [self._byte_ids.get(b, 0) for b in text[start].encode()]
        return array("i", ids).tobytes()

    def _best_path(self, text: str) -> tuple[float, bytes, float]:
        """Score and ids of the best segmentation of a short text, and how much the next one loses."""
        known = text
        for char in set(text).difference(self._single):
            known = known.replace(char, UNKNOWN)
        none = -math.inf
        best, second, back = [0.0], [none], [None]
        top, runner_up, last = none, none, None
        for _, piece in self._ends.iter(known):
            size, weight, _ = piece
            score = best[-size] + weight  # the lists end where this character begins
            if score > top:
                other = second[-size] + weight
                runner_up = other if other > top else top
                top, last = score, piece
            elif score > runner_up:
                runner_up = score
            if size == 1:  # the shortest piece comes last, and every character is one
                best.append(top)
                second.append(runner_up)
                back.append(last)
                top, runner_up, last = none, none, None
        ids: list[int] = []
        at = len(text)
        while at:
            size, _, piece = back[at]
            at -= size
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self._byte_ids.get(b, 0) for b in reversed(text[at].encode())]
        return best[-1], array("i", reversed(ids)).tobytes(), best[-1] - second[-1]

    def _words(self, text: str) -> list[str]:
        """The words of a text, each a piece of the lattice that can be searched alone.

        Words after one space come without it and line starts with their line end.
        """
        if not self._cut_at_line_ends or "  " in text or text[:1] == " " or SPACE in text or "\0" in text:
            return [f"\0{w}" for w in _WORD.findall(SPACE + text.replace(" ", SPACE))]
        return text.replace("\n", " \n").split(" ")

    @staticmethod
    def _spelt(word: str) -> str:
        """The text of an entry of :meth:`_words`."""
        return word[1:] if word[:1] == "\0" else word if word[:1] == "\n" else SPACE + word

    def _learn(self, words: list[str]) -> None:
        """Keep the best paths of new entries of :meth:`_words`."""
        spelt = [*map(self._spelt, words)]
        short = [i for i, text in enumerate(spelt) if len(text) <= SHORT_WORD]
        found: dict[int, tuple[float, bytes, float] | None] = {}
        for some in (short[i : i + WORDS_AT_ONCE] for i in range(0, len(short), WORDS_AT_ONCE)):
            found.update(zip(some, self._tree.best_paths([spelt[i] for i in some])))
        for i, word in enumerate(words):
            self._kept[word] = found.get(i) or self._best_path(spelt[i])

    def all_segmentations(self, texts: list[str]) -> list[list[tuple[float, bytes]]]:
        """:meth:`segmentations` of each text; the new words of many texts are searched together."""
        rows, some, new = [], [], set()
        for i, text in enumerate(texts, 1):
            some.append(self._words(text) if text else [])
            new.update(set(some[-1]).difference(self._kept))
            if len(new) >= WORDS_AT_ONCE or i == len(texts):
                if len(self._kept) > KEPT_WORDS:
                    self._kept.clear()
                    new = set().union(*some)
                self._learn([*new])
                rows += map(self._segmentations, some)
                some, new = [], set()
        return rows

    def segmentations(self, text: str) -> list[tuple[float, bytes]]:
        """Score and ids (32-bit, as bytes) of the best segmentations of a text, best first."""
        return self.all_segmentations([text])[0]

    def _segmentations(self, words: list[str]) -> list[tuple[float, bytes]]:
        if not words:
            return [(0.0, b"")]
        scores, ids, losses = zip(*map(self._kept.__getitem__, words))
        found = [(math.fsum(scores), b"".join(ids))]
        if self.n_best > 1:
            # Runners-up differ from the best only in the words where a change costs least.
            loss = np.array(losses)
            near = range(len(loss)) if len(loss) < self.n_best else np.argpartition(loss, self.n_best - 2)[: self.n_best - 1].tolist()
            paths = {at: self.lattice_paths(self._spelt(words[at])) for at in near}
            choices: list[tuple[float, dict[int, int]]] = [(0.0, {})]
            for at in near:
                worse = [(cut + paths[at][0][0] - s, {**change, at: k}) for cut, change in choices for k, (s, _) in enumerate(paths[at])]
                choices = heapq.nsmallest(self.n_best, worse, key=itemgetter(0))
            for cut, change in choices[1:]:
                other = list(ids)
                for at, k in change.items():
                    other[at] = paths[at][k][1]
                found.append((found[0][0] - cut, b"".join(other)))
        return found


def piece_texts(vocabulary: tuple[list[str], list[float], list[int]]) -> list[bytes]:
    """The UTF-8 text that each id stands for."""
    pieces, _, values = vocabulary
    return [bytes([v]) if v >= 0 else p.replace(SPACE, " ").encode() for p, v in zip(pieces, values)]


def joined(ids, texts: list[bytes]) -> str:
    """The text of a sequence of ids, without the space that encoding puts in front."""
    return b"".join(map(texts.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


_loaded: dict = {}


def _coders(model, n_best: int):
    """The library's own encoder and the segmenter for a broadcast model, kept from batch to batch."""
    import sentencepiece

    key = (id(model), n_best)
    if key not in _loaded:
        _loaded.clear()
        content, vocabulary = model.value
        _loaded[key] = sentencepiece.SentencePieceProcessor(model_proto=content), Segmenter(vocabulary, n_best)
    return _loaded[key]


def _id_lists(rows: list[bytes]) -> pa.Array:
    ends = np.array([0, *accumulate(len(ids) // 4 for ids in rows)], np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def _as_lists(rows: list[list[tuple[float, bytes]]]) -> pa.Array:
    flat = [path for row in rows for path in row]
    paths = pa.StructArray.from_arrays([pa.array([s for s, _ in flat], pa.float64()), _id_lists([ids for _, ids in flat])], names=["score", "ids"])
    return pa.ListArray.from_arrays(pa.array([0, *accumulate(map(len, rows))], pa.int32()), paths)


def segment(docs: DataFrame, model_path: str, out: str, n_best: int = 1, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``out`` of :data:`SEGMENTATIONS`.

    ``ids`` are those that the model itself gives the text. ``paths`` holds the best segmentations of the
    whole text by the weights of their pieces, best first; for a BPE model, which merges by rank, they may differ from ``ids``. ``round_trip``
    tells whether decoding the first path gives the text back (a text that holds the space mark
    itself does not come back).

    ``model_path`` is a SentencePiece model that the driver can read. There may be fewer
    than ``n_best`` segmentations. Null and empty texts have a single one without
    ids. Where scores tie, the order is the same at every run.
    """
    prepare_workers(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast((f.read(), read_vocabulary(model_path)))

    @F.arrow_udf(SEGMENTATIONS)
    def run(texts: pa.Array) -> pa.Array:
        (encoder, segmenter), plain = _coders(model, n_best), [t or "" for t in texts.to_pylist()]
        own = [array("i", ids).tobytes() for ids in encoder.encode(plain, num_threads=1)]
        rows = segmenter.all_segmentations(plain)
        same = [joined(memoryview(r[0][1]).cast("i"), segmenter.texts) == t for r, t in zip(rows, plain)]
        return pa.StructArray.from_arrays([_id_lists(own), _as_lists(rows), pa.array(same, pa.bool_())], names=["ids", "paths", "round_trip"])

    return docs.withColumn(out, run.asNondeterministic()(text_col))


def decode(rows: DataFrame, model_path: str, ids_col: str, out: str) -> DataFrame:
    """``rows`` with the text of the piece ids in ``ids_col`` in column ``out``; null ids give null."""
    prepare_workers(rows.sparkSession)
    texts = rows.sparkSession.sparkContext.broadcast(piece_texts(read_vocabulary(model_path)))

    @F.arrow_udf("string")
    def run(ids: pa.Array) -> pa.Array:
        return pa.array([joined(x.values.to_numpy().tolist(), texts.value) if x.is_valid else None for x in ids], pa.string())

    return rows.withColumn(out, run(ids_col))
