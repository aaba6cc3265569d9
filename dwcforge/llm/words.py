"""Token ids from a tokenizer file of the tokenizers library, for many texts at once."""

from __future__ import annotations

import os
import re
import sys
from array import array

CACHED = 700_000

# Small letters up to U+00FF, then ASCII punctuation: two pieces for the model.
_PLAIN = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]*)").fullmatch
# Byte-level models write the bytes 0xA1 to 0xFF (without 0xAD) as the letters of
# these numbers, and the other bytes above 0x7E as letters from U+0121 on.
_LETTERS = {**{i: 0x121 + i - 0x7F for i in range(0x7F, 0xA1)}, 0xAD: 0x143}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space and case.

    Such a tokenizer never joins what white space parts, so each new word is
    encoded once and its ids are kept for the next time; ids fit in two bytes.
    With ``special=False`` the names of special tokens in a text are ordinary text.
    """

    def __init__(self, tokenizer: str, special: bool = True) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = not special
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the tokenizer has more ids than two bytes hold")
        self.known: dict[bytes, bytes] = {}
        self.marks = {b"": b""}

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian 16-bit numbers; null is an empty text."""
        # Special tokens are written in one case, so text that may hold one keeps its own.
        words = [((t if b"<|" in t else t.lower()) if t else b"").split() for t in texts]
        if len(self.known) > CACHED:
            self.known.clear()
        self._learn(set().union(*words).difference(self.known))
        known = self.known.__getitem__
        return [b"".join(map(known, own)) for own in words]

    def _learn(self, new: set[bytes]) -> None:
        tokenize, marks, known = self.tokenizer.model.tokenize, self.marks, self.known
        others = []
        for word in new:
            plain = _PLAIN(word)
            if not plain:
                others.append(word)
                continue
            letters, mark = plain.groups()
            if mark not in marks:
                marks[mark] = self._pack(self.tokenizer.encode(mark.decode(), add_special_tokens=False).ids)
            ids = known.get(letters)
            if ids is None:
                text = letters.decode("latin-1")
                ids = self._pack([x.id for x in tokenize(text if text.isascii() else text.translate(_LETTERS))])
                known[letters] = ids
            if mark:
                known[word] = ids + marks[mark]
        found = self.tokenizer.encode_batch_fast(
            [w.decode("utf-8", "replace") for w in others], add_special_tokens=False
        )
        known.update((w, self._pack(x.ids)) for w, x in zip(others, found))

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        packed = array("H", ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()
