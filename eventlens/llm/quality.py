"""Quality classification by compression.

A text compresses better with a zstandard dictionary of texts like it. One
dictionary is built from good labelled texts and one from bad ones; the difference of the
two compressed sizes, divided by their sum, says which kind a text resembles, and
a logistic curve fitted on labelled texts outside the dictionaries turns it
into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.samples import labelled_sample
from eventlens.llm.tables import prepare_workers

#: At most this many labelled documents of each class are used for fitting.
SAMPLE_PER_CLASS = 3000
#: At most this many bytes of text of each class; long documents take part whole.
SAMPLE_BYTES = 12_000_000
#: Size of each dictionary, and of the passages taken from texts that do not fit in whole.
DICTIONARY_BYTES, PASSAGE_BYTES = 1_000_000, 256
#: Texts are compressed in pieces of this size, each against the dictionary
#: alone; otherwise a long text would mostly be predicted from itself.
PIECE_BYTES = 1024
LEVEL = 6


def _dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """All texts, each cut to the same share if they exceed ``size``: to passages spread from its start to its end."""
    share, left = size, size
    for i, n in enumerate(sorted(len(t) + 1 for t in texts)):
        share = left // (len(texts) - i)
        if n > share:
            break
        left -= n
    count = max(2, share // PASSAGE_BYTES)
    length = max(1, share // count - 1)
    parts: list[bytes] = []
    for text in texts:
        if len(text) < share:
            parts.append(text)
        else:
            last = len(text) - length
            parts += [text[(at := last * i // (count - 1)) : at + length] for i in range(count)]
    return b"\n".join(parts)


@dataclass
class QualityModel:
    """``slope`` and ``offset`` turn a size difference into the log-odds of good quality."""

    bad: bytes
    good: bytes
    slope: float = 0.0
    offset: float = 0.0
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_compressors": []}

    def difference(self, text: bytes) -> float:
        """Positive if the good dictionary helps more; 0 for an empty text."""
        if not self._compressors:
            for content in (self.bad, self.good):
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=LEVEL)
                self._compressors.append(
                    zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False)
                )
        pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
        bad, good = (sum(len(c.compress(p)) for p in pieces) for c in self._compressors)
        return (bad - good) / (bad + good) if pieces else 0.0

    def score(self, texts: list[bytes]) -> np.ndarray:
        z = self.offset + self.slope * np.array([self.difference(t) for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a weighted logistic curve, by Newton's method with a slight pull to 0."""
    scale = x.std() or 1.0
    a = np.stack([x / scale, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (weight * (p - y)) + 1e-2 * w
        w -= np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2), gradient)
        w = np.clip(w, -30, 30)
    return float(w[0] / scale), float(w[1])


def fit(texts: list[str], labels: np.ndarray, share_good: float) -> QualityModel:
    """Even documents of each class fill its dictionary, odd ones fit the curve.

    ``share_good`` is the share of good documents among all labelled ones, to
    which the probabilities are calibrated. With no examples of a class
    every text gets that share as its score.
    """
    by_class = [[t.encode() for t, y in zip(texts, labels) if y == value] for value in (0, 1)]
    model = QualityModel(_dictionary(by_class[0][::2]), _dictionary(by_class[1][::2]))
    held = [by_class[0][1::2], by_class[1][1::2]]
    if not all(held):
        share = min(max(share_good, 1e-3), 1 - 1e-3)
        return QualityModel(b" " * 8, b" " * 8, 0.0, float(np.log(share / (1 - share))))
    x = np.array([model.difference(t) for t in held[0] + held[1]])
    y = np.repeat([0.0, 1.0], [len(h) for h in held])
    weight = np.where(y > 0, share_good / len(held[1]), (1 - share_good) / len(held[0])) * len(y)
    model.slope, model.offset = _logistic(x, y, weight)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """A model fitted on a bounded sample of the labelled documents."""
    texts, y = labelled_sample(docs, labels, label, per_class, SAMPLE_BYTES, id_col, text_col)
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0]
    return fit(texts, y, 0.5 if share is None else float(share))


def score(docs: DataFrame, model: QualityModel, out: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the probability of good quality of each whole text in column ``out``.

    A null text is scored as an empty one, which gives no evidence either way.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.fill_null("").cast(pa.binary()).to_pylist()))

    return docs.withColumn(out, quality.asNondeterministic()(text_col))
