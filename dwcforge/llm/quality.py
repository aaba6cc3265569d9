"""Text quality, told by a regularised quadratic discriminant over statistics of documents.

Every text gets a few statistics, transformed so that they spread evenly. For good
and for poor documents their means and covariances are summed up by Spark over all
labelled documents; the covariances are shrunk towards the pooled variances, so
that a statistic that hardly varies in one class does not decide alone. A score is
the logistic of the difference of the two log densities, each a Mahalanobis
distance worked out with the inverse Cholesky factor that the model keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log, log1p, sqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import add_columns, quoted

THRESHOLD = 0.5
SHRINKAGE = 0.2
PIECE_BYTES = 1 << 20

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b".,;:!?'\"()-"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _MARKS)

NAMES = [
    "words", "word length", "capitals", "digits", "marks", "symbols",
    "distinct words", "distinct pairs", "most frequent word", "words to a line",
]


class Model(NamedTuple):
    """For poor and for good documents: log of the share, mean and inverse Cholesky factor."""

    classes: list[tuple[float, np.ndarray, np.ndarray]]


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """Words between white space, about PIECE_BYTES of text at a time."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def statistics_of(text: bytes | None) -> list[float]:
    """The statistics named in NAMES; a text without words has 0 for each."""
    text = text or b""
    counts: dict[bytes, int] = {}
    pairs: set[int] = set()
    words = letters = 0
    for piece in word_pieces(text):
        for word in piece:
            counts[word] = counts.get(word, 0) + 1
        pairs.update(map(hash, zip(piece, piece[1:])))
        words += len(piece)
        letters += sum(map(len, piece))
    if not words:
        return [0.0] * len(NAMES)

    def share(kind: bytes) -> float:
        return sqrt((len(text) - len(text.translate(None, kind))) / letters)

    return [
        log1p(words), log(letters / words), share(_UPPER), share(_DIGITS), share(_MARKS), share(_SYMBOLS),
        log1p(len(counts)) / log1p(words), (1 + len(pairs)) / words,
        sqrt(max(counts.values()) / words), log1p(words / (1 + text.count(b"\n"))),
    ]


def text_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Documents with ``statistics``, an array of doubles for the whole text (see NAMES).

    Null and empty texts have zeros. A column named ``statistics`` is replaced.
    """
    source = F.col(quoted(text)).cast("binary")
    return add_columns(docs, source, "statistics array<double>", lambda: lambda texts: [[statistics_of(t) for t in texts]], keep)


def learn(statistics: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality") -> Model:
    """Class means and shrunk covariances over all labelled documents.

    ``labels`` has ids and the labels 0 (poor) or 1 (good); others and null count for
    nothing. Documents with equal statistics and label count once, so that a text
    copied a thousand times does not shape its class. A class without documents
    takes the shape of all; its share alone then decides.
    """
    size = len(NAMES)
    known = labels.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(label)).cast("int").alias("label")).filter("label in (0, 1)")
    rows = statistics.select(F.col(quoted(doc_id)).alias("id"), "statistics").join(known, "id").select("label", "statistics").distinct()
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = [F.sum(F.col("statistics")[i]) for i in range(size)]
    products = [F.sum(F.col("statistics")[i] * F.col("statistics")[j]) for i, j in pairs]
    found = {r[0]: r[1:] for r in rows.groupBy("label").agg(F.count("*"), *sums, *products).collect()}

    def shape(values: tuple) -> tuple[np.ndarray, np.ndarray]:
        mean, spread = np.array(values[1 : size + 1]) / values[0], np.zeros((size, size))
        for (i, j), total in zip(pairs, values[size + 1 :]):
            spread[i, j] = spread[j, i] = total / values[0] - mean[i] * mean[j]
        return mean, spread

    if not found:
        return Model([(log(0.5), np.zeros(size), np.eye(size))] * 2)
    everything = shape(tuple(map(sum, zip(*found.values()))))
    shapes = [shape(found[k]) if k in found else everything for k in (0, 1)]
    counts = [found[k][0] if k in found else 0 for k in (0, 1)]
    # Variance within the classes, and a little of its own for a statistic without any.
    pooled = sum(n * np.diag(s[1]) for n, s in zip(counts, shapes)) / sum(counts) + 1e-4
    classes = []
    for count, (mean, spread) in zip(counts, shapes):
        weight = max(SHRINKAGE, size / (size + count))
        factor = np.linalg.cholesky((1 - weight) * spread + weight * np.diag(pooled))
        classes.append((log((count + 0.5) / (sum(counts) + 1)), mean, np.linalg.inv(factor)))
    return Model(classes)


def _log_density(share: float, mean: np.ndarray, inverse: np.ndarray) -> Column:
    """Log of the class's share and normal density, but for what all classes have in common."""
    apart = [F.col("statistics")[i] - float(m) for i, m in enumerate(mean)]
    total = F.lit(share + float(np.log(np.diag(inverse)).sum()))
    for row, factors in enumerate(inverse):
        part = F.lit(0.0)
        for value, factor in zip(apart, factors[: row + 1]):
            part = part + value * float(factor)
        total = total - part * part / 2
    return total


def score_quality(statistics: DataFrame, model: Model) -> DataFrame:
    """Documents with ``score``, the probability (0 to 1) that the text is good.

    Needs the column ``statistics``, which is dropped. Texts without words are
    scored like any other, by their zeros. A column named ``score`` is replaced.
    """
    poor, good = (_log_density(*c) for c in model.classes)
    # exp of more than 700 would not be a number that a double can hold.
    score = 1 / (1 + F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), poor - good))))
    return statistics.withColumn("score", score).drop("statistics")
