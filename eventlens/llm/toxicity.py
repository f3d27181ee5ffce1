"""Toxicity by multiple-instance learning.

Only documents carry labels, but a few sentences make a document toxic. Each
sentence gets a probability from the weights of its words, and the document's
probability is their noisy-or: one minus the product of the sentences' chances of being
clean. Training fits the word weights to the document labels through that formula, so
the model learns which sentences are to blame and can point them out.

Even harmless sentences have some small probability, which would add up over a long document. So scores
count only what a sentence has beyond the usual range of sentences in clean documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.samples import labelled_sample
from eventlens.llm.tables import prepare_workers
from eventlens.llm.words import Words, slices

#: Word weights are kept in ``2 ** BITS`` slots, addressed by the word's hash.
BITS = 20
#: At most this many labelled documents of each class are used for training.
SAMPLE_PER_CLASS = 3000
#: At most this many bytes of text of each class; documents take part whole, and beyond that the longest are left out.
SAMPLE_BYTES = 12_000_000

#: Bytes of text whose features are worked out at a time while fitting, and words that a step handles at a time.
FIT_BYTES = 1 << 18
FIT_WORDS = 1 << 19

#: The share of sentences in clean training documents that count as usual.
USUAL = 0.99

#: A word counts as a whole (None) and by its first bytes, so that inflected forms share weights.
PREFIXES = (None, 4, 5)

_KIND = np.uint64(0x9FB21C651E98DF)
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


def _instances(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's weight slots (a row per kind of feature), its sentence, and each sentence's text."""
    kinds = [words.hashes(n) + np.uint64(n or 0) * _KIND for n in PREFIXES]
    slots = (np.stack(kinds) >> np.uint64(64 - BITS)).astype(np.int64)
    if not len(words.starts):
        return slots, slots[0], slots[0]
    marks = np.concatenate(([0], np.cumsum(_ENDS[words.data])))[words.starts]
    new = np.ones(len(marks), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (words.text_of[1:] != words.text_of[:-1])
    return slots, np.cumsum(new) - 1, words.text_of[new]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    #: What a sentence may add to minus the log of the document's chance of being clean before it counts.
    usual: float = 0.0

    def sentences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's sentence, each sentence's text, and each sentence's probability."""
        slots, sentence_of, text_of = _instances(words)
        z = self.bias + np.bincount(sentence_of, self.weights[slots].sum(axis=0), minlength=len(text_of))
        return sentence_of, text_of, 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """The noisy-or of what each text's sentences have beyond usual ones; 0 for a text without words."""
        out = np.zeros(len(texts))
        for words in slices(texts):
            _, text_of, p = self.sentences(words)
            beyond = np.minimum(0, np.log1p(-np.minimum(p, 1 - 1e-12)) + self.usual)
            clean = np.bincount(text_of, beyond, minlength=words.n_texts)
            out[words.first : words.first + words.n_texts] = -np.expm1(clean)
        return out

    def worst(self, texts: pa.Array, threshold: float) -> list[list[dict]]:
        """Of each text the sentences at or above ``threshold``, as byte ranges with scores."""
        out: list[list[dict]] = []
        for words in slices(texts):
            sentence_of, text_of, p = self.sentences(words)
            found: list[list[dict]] = [[] for _ in range(words.n_texts)]
            for s in np.flatnonzero(p >= threshold).tolist():
                a, b = np.searchsorted(sentence_of, (s, s + 1))
                start = words.text_starts[text_of[s]]
                found[text_of[s]].append({"start": int(words.starts[a] - start), "end": int(words.ends[b - 1] - start), "score": float(p[s])})
            out += found
        return out


def _numbered(texts: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The words of ``texts`` in blocks: each word's features, and its sentence, counted from 0 in each block.

    Also the text of each sentence, and the weight slot of each feature. Features number the slots in use.
    """
    blocks, held, n_words, n_sentences = [], [], 0, 0
    text_of, number = [np.empty(0, np.int64)], np.zeros(1 << BITS, np.int32)

    def close() -> None:
        nonlocal n_words, n_sentences
        if n_words:
            blocks.append((np.concatenate([s for s, _ in held], axis=1), np.concatenate([s for _, s in held])))
        held.clear()
        n_words = n_sentences = 0

    for words in slices(pa.array(texts, pa.string()), FIT_BYTES):
        slots, sentence, of = _instances(words)
        number[slots] = 1
        held.append((slots.astype(np.int32), (sentence + n_sentences).astype(np.int32)))
        text_of.append(of + words.first)
        n_words, n_sentences = n_words + len(sentence), n_sentences + len(of)
        if n_words >= FIT_WORDS:
            close()
    close()
    # Features get numbers from a table of all slots, as sorting every word's slots takes many times their memory.
    used = np.flatnonzero(number)
    number[used] = np.arange(len(used))
    for slots, _ in blocks:
        for row in slots:
            row[:] = number[row]
    return blocks, np.concatenate(text_of), used


def fit(texts: list[str], labels: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 2e-4) -> ToxicityModel:
    """Fit word weights to document labels by Adam on the noisy-or likelihood.

    Each step goes through the words block by block, so only their feature numbers are held for all texts at once.
    """
    blocks, text, used = _numbered(texts)
    if not len(text) or len(set(labels)) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(1e-4)) if not len(labels) or not labels.max() else 0.0)
    firsts = np.cumsum([0, *(sentence[-1] + 1 for _, sentence in blocks)])
    y = np.asarray(labels, float)
    each = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
    w = np.zeros(len(used) + 1)
    w[-1] = -9.0
    m, v = np.zeros_like(w), np.zeros_like(w)

    def evidence() -> np.ndarray:
        return w[-1] + np.concatenate([np.bincount(sentence, sum(w[s] for s in slots)) for slots, sentence in blocks])

    for step in range(1, steps + 1):
        z = np.clip(evidence(), -40, 40)
        total = np.bincount(text, np.log1p(np.exp(z)), minlength=len(y))
        pull = each * np.where(y > 0, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0)
        by_sentence = pull[text] / (1 + np.exp(-z)) / len(y)
        g = np.zeros_like(w)
        for first, (slots, sentence) in zip(firsts, blocks):
            by_word = by_sentence[first:][sentence]
            g[:-1] += sum(np.bincount(s, by_word, minlength=len(used)) for s in slots)
        g[-1] = by_sentence.sum()
        g[:-1] += decay * np.sign(w[:-1])
        m += 0.1 * (g - m)
        v += 0.001 * (g * g - v)
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = w[:-1]
    clean = (y == 0)[text]
    sums = np.logaddexp(0, evidence())
    return ToxicityModel(weights, float(w[-1]), float(np.quantile(sums[clean], USUAL)) if clean.any() else 0.0)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """A model fitted on a bounded sample of the labelled documents.

    Without examples of both classes every text gets one and the same verdict.
    """
    return fit(*labelled_sample(docs, labels, label, per_class, SAMPLE_BYTES, id_col, text_col))


def score(docs: DataFrame, model: ToxicityModel, out: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the toxicity of each whole text in column ``out``; 0 for null and empty texts."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.withColumn(out, toxicity.asNondeterministic()(text_col))


def locate(docs: DataFrame, model: ToxicityModel, out: str, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with the offending sentences of each text in column ``out``: byte ranges of the UTF-8 text, and scores."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf("array<struct<start:int,end:int,score:double>>")
    def sentences(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.worst(texts, threshold), kind)

    return docs.withColumn(out, sentences.asNondeterministic()(text_col))
