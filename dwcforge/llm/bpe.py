"""Byte-level BPE: text to token ids and back, by a table of merge ranks.

Pre-tokens are merged through a queue of ranks. A bucket per rank holds the
places where a pair of that rank starts; a two-level bitmap of the filled
buckets gives the lowest rank by find-first-set. Tokens are linked lists in
arrays, so a merge costs the same in a word as in a run of a million letters,
and a place whose pair has changed meanwhile is skipped when it comes up. One
queue serves all new pre-tokens of a batch of texts.
"""

from __future__ import annotations

import base64
import os

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import add_columns, once_per_worker, quoted

#: Contractions, words, numbers and other signs with a space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Buckets of positions by rank; the lowest filled bucket is found by bitmaps."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}
        self.top = 0

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, a, b in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(places[a:b])
                continue
            self.buckets[rank] = [places[a:b]]
            self.words[rank >> 8] = self.words.get(rank >> 8, 0) | 1 << (rank & 255)
            self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        high = (self.top & -self.top).bit_length() - 1
        word = self.words[high]
        low = (word & -word).bit_length() - 1
        self.words[high] = word & (word - 1)
        if not self.words[high]:
            self.top &= self.top - 1
        places = self.buckets.pop(rank := high << 8 | low)
        found = np.sort(np.concatenate(places) if len(places) > 1 else places[0])
        return rank, found[np.diff(found, prepend=-1) != 0] if len(found) > 1 else found


class BytePairEncoder:
    """Encodes and decodes with one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        import regex

        self.split = regex.compile(pattern).findall
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.digits = [str(i) for i in range(self.size)]
        self.single = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        merges = [
            (ranks[t[:i]] * self.size + ranks[t[i:]], rank)
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        self.pairs, self.merged = np.array(sorted(merges), dtype=np.int64).reshape(-1, 2).T.copy()
        # A merge can open a pair of lower rank only if the new token is part of
        # an older one. Such ranks are merged one place at a time in each word.
        parts = np.concatenate(np.divmod(self.pairs, self.size))
        self.late = np.zeros(self.size, dtype=bool)
        self.late[parts[parts > np.tile(self.merged, 2)]] = True
        self.byte_pairs = self._rank(self.single[:, None], self.single[None, :])
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, or -1 where they don't merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """Token ids of non-empty words, one after another, and where each word's begin."""
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(w) for w in words])
        size = len(text)
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        token = self.single[text]
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[ends - 1] = size
        before[ends[:-1]] = -1
        alive = np.ones(size, dtype=bool)
        rank = np.full(size + 1, -1)
        places = np.flatnonzero(after < size)
        rank[places] = self.byte_pairs[text[places], text[places + 1]]
        queue = RankQueue()
        places = places[rank[places] >= 0]
        queue.push(rank[places], places)
        while queue.top:
            lowest, at = queue.pop()
            at = at[rank[at] == lowest]
            if not len(at):
                continue
            if self.late[lowest]:
                first = np.diff(word[at], prepend=-1) != 0
                if not first.all():
                    queue.push(rank[at[~first]], at[~first])
                at = at[first]
            elif len(at) > 1:
                # In a run of overlapping pairs every other one merges, from the left.
                fresh = np.concatenate([[True], after[at[:-1]] != at[1:]])
                if not fresh.all():
                    order = np.arange(len(at))
                    at = at[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]
            gone = after[at]
            token[at] = lowest
            alive[gone] = False
            rank[gone] = -1
            after[at] = follow = after[gone]
            inner = follow < size
            before[follow[inner]] = at[inner]
            rank[at] = -1
            lead = before[at]
            changed = np.concatenate([at[inner], lead[lead >= 0]])
            rank[changed] = new = self._rank(token[changed], token[after[changed]])
            changed, new = changed[new >= 0], new[new >= 0]
            if len(changed):
                queue.push(new, changed)
        left = np.flatnonzero(alive)
        return token[left], np.searchsorted(left, [0, *ends]).tolist()

    def _keep(self, words: list[str], ids: np.ndarray, cuts: list[int] | None = None) -> None:
        packed = ids.astype("<u4").tobytes()
        cuts = cuts or list(range(len(words) + 1))
        self.known.update((w, packed[4 * a : 4 * b]) for w, a, b in zip(words, cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as if each match of the pattern were merged alone."""
        pieces = [self.split(t) for t in texts]
        if len(self.known) > CACHED:
            self.known.clear()
        new = list(set().union(*pieces).difference(self.known))
        if new:
            raw = [p.encode() for p in new]
            whole = [self.ranks.get(r, -1) for r in raw]
            self._keep([p for p, w in zip(new, whole) if w >= 0], np.array([w for w in whole if w >= 0]))
            parts = [(p, r) for p, r, w in zip(new, raw, whole) if w < 0]
            if parts:
                self._keep([p for p, _ in parts], *self.merge([r for _, r in parts]))
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, own)), dtype="<u4") for own in pieces]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _with_encoder(docs: DataFrame, source: Column, ranks_path: str, fields: str, work, keep=None) -> DataFrame:
    # A rank file has a fixed size of about a megabyte, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast([read_ranks(ranks_path)])

    def prepare():
        encoder = once_per_worker(shared, BytePairEncoder)
        return lambda values: work(encoder, values)

    return add_columns(docs, source, fields, prepare, keep)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_text(docs: DataFrame, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Documents with ``token_ids``, an array of ints; a null text is an empty one."""
    return _with_encoder(
        docs, F.coalesce(F.col(quoted(text)), F.lit("")), ranks_path or default_ranks(), "token_ids array<int>",
        lambda encoder, texts: [[x.astype(np.int32) for x in encoder.encode(texts)]],
    )


def decode_ids(docs: DataFrame, ids: str = "token_ids", ranks_path: str | None = None) -> DataFrame:
    """Documents with ``decoded``, the bytes of their token ids; null ids give none."""
    packed = F.coalesce(F.array_join(F.col(quoted(ids)), " "), F.lit(""))
    return _with_encoder(
        docs, packed, ranks_path or default_ranks(), "decoded binary",
        lambda encoder, rows: [[encoder.decode(map(int, r.split())) for r in rows]],
    )


def round_trip(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    from hashlib import sha256

    def digests(encoder, texts):
        ids = [x.tolist() for x in encoder.encode(texts)]
        digit = encoder.digits.__getitem__
        return [
            [len(x) for x in ids],
            [sha256(" ".join(map(digit, x)).encode()).hexdigest() for x in ids],
            [sha256(encoder.decode(x)).hexdigest() for x in ids],
        ]

    return _with_encoder(
        docs, F.coalesce(F.col(quoted(text)), F.lit("")), ranks_path or default_ranks(),
        "n_tokens long, ids_sha256 string, decoded_sha256 string", digests, keep=[doc_id],
    )
