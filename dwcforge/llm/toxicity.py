"""Toxic text, told by how well two compression dictionaries fit it.

One zstandard dictionary is made from passages that mark toxic documents, one
from ordinary text; both share a large ordinary part. A window of text (a word
between spaces) that compresses to fewer bytes with the first is suspicious.
All suspicious windows of a document count together: each adds evidence by how
much rarer windows of its length and saving are in ordinary text of the same
size. How much evidence makes a document toxic is calibrated on the labelled
documents. Parts of words match too, so unseen forms of a known insult are found.
"""

from __future__ import annotations

from collections import Counter
from math import inf, log, log1p
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import add_columns, quoted

PER_CLASS = 2000
THRESHOLD = 0.7
ORDINARY_BYTES = 16_000
CACHED = 500_000
LEVELS = 80

#: Letters and digits stay; ASCII capitals become small letters, all other ASCII a space.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
# Follows each window and ends each dictionary: zstandard looks for no matches in
# the last bytes of its input, and the block's fixed cost is then paid by this.
_CARRIER = b"\n\n\n0123456789abcdef0123\n\n\n"
_GAP = b"\0" * 5


class Model(NamedTuple):
    """Two dictionaries, what windows tell by (length, bytes saved), and toxic shares by level of evidence.

    A gain is the number of such windows that a toxic document has beyond the
    ordinary, divided by the ordinary share of such windows in a text.
    """

    toxic: bytes
    ordinary: bytes
    gains: dict[tuple[int, int], float]
    shares: list[float]


class Windows:
    """Length and saving of a window: how much better the toxic dictionary fits."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        import zstandard as z

        options = z.ZstdCompressionParameters(
            format=z.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
            strategy=z.STRATEGY_GREEDY, min_match=4, window_log=max(17, len(toxic).bit_length() + 1), hash_log=15, chain_log=15, search_log=5,
            target_length=16,
        )
        self.toxic, self.ordinary = (
            z.ZstdCompressor(
                dict_data=z.ZstdCompressionDict(d + _GAP + _CARRIER, dict_type=z.DICT_TYPE_RAWCONTENT),
                compression_params=options,
            ).compress
            for d in (toxic, ordinary)
        )

    def cell(self, word: bytes) -> tuple[int, int]:
        # A longer word is cut into pieces of 40 bytes; the best one counts.
        saved = max(
            len(self.ordinary(window)) - len(self.toxic(window))
            for window in (b" " + word[i : i + 40] + b" " + _CARRIER for i in range(0, len(word), 40))
        )
        return min(len(word), 12), min(saved, 8)


def words_of(text: bytes | None) -> set[bytes]:
    return set((text or b"").translate(_WORDS).split())


def distinct_words(text: bytes | None) -> tuple[int | None, bytes]:
    """The lowest hash of a text's word triples, which near copies share, and its distinct words."""
    words = (text or b"").translate(_WORDS).split()
    least = min((crc32(b" ".join(t)) for t in zip(words, words[1:], words[2:])), default=None)
    return least, b" ".join(sorted(set(words)))


def _without_copies(texts: list[tuple[int | None, bytes]]) -> list[set[bytes]]:
    """Distinct words of each text, leaving out near copies of an earlier one."""
    seen, kept = set(), []
    for least, words in texts:
        if least is None or least not in seen:
            seen.add(least)
            kept.append(set(words.split()))
    return kept


def _beginnings(word: bytes) -> list[bytes]:
    return [word[:n] for n in range(4, min(len(word), 12) + 1)]


def _content(counts: Counter, size: float = inf) -> list[bytes]:
    """The most frequent words that fit into ``size`` bytes, the most frequent last."""
    chosen = []
    for word, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
        size -= len(word) + 1
        if size < 0:
            break
        chosen.append(word)
    return chosen[::-1]


def level_of(gains: list[float]) -> int:
    """Level of evidence, in halves of a natural logarithm, from the gains of a text's distinct windows."""
    return min(LEVELS, int(2 * sum(log1p(g / len(gains)) for g in gains if g)))


def rising_shares(toxic: Counter, ordinary: Counter) -> list[float]:
    """Share of toxic documents at each level, fitted so that it never falls as evidence rises.

    Levels that no document has lie on the line between their neighbours.
    """
    levels = sorted(toxic.keys() | ordinary.keys())
    if not levels:
        return [0.0] * (LEVELS + 1)
    blocks: list[list[float]] = []  # toxic documents, all documents, levels
    for level in levels:
        blocks.append([toxic[level], toxic[level] + ordinary[level], 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    # Half an ordinary document more: a single toxic one may be chance.
    fitted = [t / (n + 0.5) for t, n, size in blocks for _ in range(size)]
    return np.interp(range(LEVELS + 1), levels, fitted).tolist()


def train(toxic: list[tuple[int | None, bytes]], ordinary: list[tuple[int | None, bytes]]) -> Model:
    """Dictionaries and gains from labelled texts, each given by ``distinct_words``.

    The model is not calibrated and scores levels.

    Word beginnings mark toxic text if they are in at least a hundredth of it (and
    five documents) and eight times as often as in ordinary text; near copies count once.
    """
    bad, good = _without_copies(toxic), _without_copies(ordinary)
    counts = [Counter() for _ in range(2)]
    for count, texts in zip(counts, (bad, good)):
        for words in texts:
            count.update({b for w in words for b in _beginnings(w)})
    least = max(5, len(bad) / 100)
    marks = {
        b for b, n in counts[0].items()
        if n >= least and log((n + 0.5) / (len(bad) + 1) * (len(good) + 1) / (counts[1][b] + 0.5)) > log(8)
    }
    marked = Counter(w for words in bad for w in words if not marks.isdisjoint(_beginnings(w)))
    usual = Counter(w for words in good for w in words if len(w) > 2 and w not in marked)
    own = _content(marked)
    own_size = sum(map(len, own)) + len(own)
    rest = _content(usual, ORDINARY_BYTES + own_size)
    size, shared = 0, len(rest)
    while shared and size < own_size:
        shared -= 1
        size += len(rest[shared]) + 1
    # The same ordinary words come first in both; then the marks, or as many bytes more.
    pair = [b" " + b" ".join(rest[:shared] + last) + b" " for last in (own, rest[shared:])]

    windows = Windows(*pair)
    known: dict[bytes, tuple[int, int]] = {}
    cells = [Counter() for _ in range(2)]
    for count, texts in zip(cells, (bad, good)):
        for words in texts:
            known.update((w, windows.cell(w)) for w in words if w not in known)
            count.update(known[w] for w in words if known[w][1] > 1)
    sizes = [sum(map(len, texts)) for texts in (bad, good)]
    gains = {}
    for size, saved in ((n, s) for n in range(1, 13) for s in range(2, 9)):
        more = [(size, s) for s in range(saved, 9)]
        # Beyond what any ordinary window saves, an unseen saving is as telling as the best known one.
        seen = more[:1] if any(cells[1][c] for c in more) else more
        usual_share = (cells[1][size, saved] + 0.5) / (sizes[1] + 1)
        beyond = max(cells[0][c] for c in seen) - 3 - sizes[0] * usual_share  # a few windows may be chance
        if beyond > 0:
            gains[size, saved] = beyond / len(bad) / usual_share
    return Model(*pair, gains, [float(level) for level in range(LEVELS + 1)])


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic", per_class: int = PER_CLASS) -> Model:
    """Train on at most ``per_class`` documents of each label, chosen by a hash of their id.

    The shares are calibrated on all labelled documents, so they hold however
    rare toxic ones are. Copies of a text count once.
    ``labels`` has the ids and the labels 0 or 1; other and null labels are left out.
    """
    known = labels.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(label)).alias("label")).filter("label in (0, 1)")
    texts: list[list[tuple[int | None, bytes]]] = []
    for value in (1, 0):
        some = known.filter(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        found = docs.join(F.broadcast(some), F.col(quoted(doc_id)) == F.col("id"), "left_semi")
        source = F.col(quoted(text)).cast("binary")
        words = add_columns(found, source, "least long, words binary", lambda: lambda some: list(zip(*map(distinct_words, some))), [])
        texts.append([(r.least, bytes(r.words)) for r in words.collect()])
    model = train(*texts)
    # Every document gets its level first: joining levels to labels moves no texts.
    whole = docs.select(
        F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).alias("text"), F.xxhash64(quoted(text)).alias("copy")
    )
    levels = score_toxicity(whole, model, keep=["id", "copy"]).join(known, "id")
    counts = (Counter(), Counter())
    for row in levels.groupBy("label", "score").agg(F.countDistinct("copy").alias("n")).collect():
        counts[int(row.label)][int(row.score)] = row.n
    return model._replace(shares=rising_shares(counts[1], counts[0]))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Documents with ``score``: the share of toxic documents among those with as much evidence.

    Every window of the whole text counts. Texts that are null, have no words or
    nothing suspicious score 0. A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))  # some 40 kB

    def prepare():
        toxic, ordinary, gains, shares = shared.value
        windows, known = Windows(toxic, ordinary), {}

        def score(texts):
            if len(known) > CACHED:
                known.clear()
            scores = []
            for text in texts:
                words = words_of(text)
                known.update((w, gains.get(windows.cell(w), 0.0)) for w in words.difference(known))
                level = level_of([known[w] for w in words])
                scores.append(shares[level] if level else 0.0)
            return [scores]

        return score

    return add_columns(docs, F.col(quoted(text)).cast("binary"), "score double", prepare, keep)


def without_toxic(docs: DataFrame, model: Model, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Documents that score below ``threshold``, with their own columns."""
    whole = docs.select(F.struct("*").alias("document"), F.col(quoted(text)).alias("text"))
    return score_toxicity(whole, model, keep=["document"]).filter(F.col("score") < threshold).select("document.*")
