"""Token ids of whole texts, with the ids of every recurring piece remembered."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from string import punctuation

import numpy as np

# White space as tokenizers see it (the Unicode property).
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUN_BEFORE_BLANK = re.compile(f"[{BLANK}] ")
PIECE = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
# Pieces that one worker remembers; a full memory starts anew.
REMEMBERED = 400_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceMemory(dict):
    """Splits texts where a blank follows a word and looks each piece up.

    Tokens never reach across such a place, so the results of the pieces put together are the
    result of the text. A key stands for itself with one blank before it. Where ``marks_apart``
    holds, no token reaches from letters into the punctuation after them either.
    """

    marks_apart = True

    def __init__(self):
        super().__init__()
        self.after_letters: dict[str, bytes] = {}

    def compute(self, piece: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        word = piece.rstrip(punctuation) if self.marks_apart else piece
        if len(word) < len(piece) and self.all_letters(word):
            found = self[word] + self.marks(piece[len(word):])
        else:
            found = self.compute(" " + piece)
        self[piece] = found
        return found

    def all_letters(self, word: str) -> bool:
        return word.isalpha()

    def marks(self, run: str) -> bytes:
        """The result for punctuation that follows letters."""
        found = self.after_letters.get(run)
        if found is None:
            if len(self.after_letters) >= REMEMBERED // 10:
                self.after_letters.clear()
            found = self.after_letters[run] = self.compute("a" + run)[len(self.compute("a")):]
        return found

    def of(self, text: str) -> bytes:
        if not text:
            return b""
        if RUN_BEFORE_BLANK.search(text):
            return b"".join(self[p[1:]] if p[0] == " " else self.compute(p) for p in PIECE.findall(text))
        first, *rest = text.split(" ")
        return (self.compute(first) if first else b"") + b"".join(map(self.__getitem__, rest))


def byte_names() -> dict[str, int]:
    """The characters under which a byte-level vocabulary lists the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenIds(PieceMemory):
    """Ids as little-endian unsigned 32-bit integers, without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # A word of Latin letters goes straight to the merges if the vocabulary treats it as one
        # unit, and marks after it as another; the library's way through a text costs more.
        self.lead = {("\u0120ab",): "\u0120", ("ab",): ""}.get(self.units(" ab"))
        self.folds = self.units("AB") == ("ab",)
        if self.units(" ab,.") != (*self.units(" ab"), ",."):
            self.lead, self.marks_apart = None, False
        normalizer = self.tokenizer.normalizer
        self.merge = self.tokenizer.model.tokenize
        self.normal = normalizer.normalize_str if normalizer else str
        # Up to here, the vocabulary takes letters for letters.
        self.plain = "\xff" if self.normal("".join(filter(str.isalpha, map(chr, range(128, 256))))).isalpha() else "\x7f"
        self.line_end_is_blank = normalizer is not None and normalizer.normalize_str("a\nb") == normalizer.normalize_str("a b")
        self.names = {byte: name for name, byte in byte_names().items()}

    def units(self, text: str) -> tuple[str, ...]:
        """The units within which the vocabulary merges."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return tuple(unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def all_letters(self, word: str) -> bool:
        # Lower-casing can leave a combining mark, which the punctuation after it then joins.
        return word.isalpha() and (word.isascii() or max(word) <= self.plain or self.normal(word).isalpha())

    def __missing__(self, piece: str) -> bytes:
        if self.lead is None or not (piece.isascii() and piece.isalpha()):
            return super().__missing__(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[piece] = self.merged(self.lead + (piece.lower() if self.folds else piece))
        return found

    def merged(self, unit: str) -> bytes:
        return array("I", [token.id for token in self.merge(unit)]).tobytes()

    def of(self, text: str) -> bytes:
        return super().of(text.replace("\n", " ") if self.line_end_is_blank else text)

    def compute(self, piece: str) -> bytes:
        if self.lead is not None and piece[0] == " ":
            word = piece[1:]
            if word.isalpha() and (word.isascii() or max(word) <= "\xff"):
                word = word.lower() if self.folds else word
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self.names)
                return self.merged(self.lead + word)
        return self.encoded(piece)

    def encoded(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The worker's own encoder, kept between tasks."""
    return TokenIds(path)
