"""Exact token counts of every prefix of a text, by dynamic programming over byte-pair merges."""

from __future__ import annotations

import json
import math
import re
from array import array
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import documents, id_and_text, slices
from hackney.llm.subwords import BLANK, PIECE, REMEMBERED, PieceMemory, byte_names, tokenizer_path

# How a byte-level vocabulary cuts text before merging, and the endings it cuts off first.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ENDINGS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


class PrefixCounts(PieceMemory):
    """For every character of a text, by how many tokens it changes the count of the text so far.

    A token may end a prefix if it can follow the last token of the prefix before it, that is, if
    merging the two tokens' bytes from scratch gives just these two. Exactly one token can, so one
    look at the tokens that end where the prefix ends settles the count. Tokens are held as strings
    with one character per byte.
    """

    def __init__(self, path: str):
        import ahocorasick
        import regex

        super().__init__()
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        names = byte_names()

        def plain(token: str) -> str:
            return "".join(chr(names[c]) for c in token)

        special = {t["content"] for t in data["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, sorted(special))) or r"(?!)")
        self.tokens = ahocorasick.Automaton()
        for token in data["model"]["vocab"].keys() - special:
            self.tokens.add_word(plain(token), plain(token))
        self.tokens.make_automaton()
        merges = (m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"])
        self.ranks = {(plain(a), plain(b)): rank for rank, (a, b) in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self.edges: dict[tuple[str, int], list] = {}
        self.word = regex.compile(WORD)
        self.blanks = re.compile(f"^[{BLANK}]+")
        self.follows: dict[tuple[str, str], bool] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts that stood at a token's left (0) or right (1) edge while it was merged, from
        its outer byte to itself, each with the rank of the merge that ended it."""
        found = self.edges.get((token, side))
        if found is None:
            part, rank, found = token, math.inf, []
            while True:
                found.append((part, rank))
                halves = self.halves.get(part)
                if not halves:
                    break
                part, rank = halves[side], self.ranks[halves]
            found.reverse()
            self.edges[token, side] = found
        return found

    def can_follow(self, before: str, token: str) -> bool:
        """Whether merging both tokens' bytes never merges across their border."""
        left, right, i, j = self.edge(before, 1), self.edge(token, 0), 0, 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get((a, b), math.inf)
            if across < a_ends and across <= b_ends and across < math.inf:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def word_counts(self, word: bytes) -> list[int]:
        """Tokens in each prefix of one word, from the empty prefix on."""
        last, count, follows = [""], [0], self.follows
        if len(follows) >= REMEMBERED:
            follows.clear()
        for end, token in self.tokens.iter(word.decode("latin-1")):
            if end + 1 < len(last):
                continue  # settled by another token
            start = end + 1 - len(token)
            if start:
                pair = last[start], token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self.can_follow(*pair)
                if not fits:
                    continue
            last.append(token)
            count.append(count[start] + 1)
        return count

    def plain_counts(self, piece: str) -> list[int]:
        """Tokens in each byte prefix of a piece (blanks, then none) without special tokens."""
        rest = self.blanks.sub("", piece, count=1)
        run = piece[:len(piece) - len(rest)]
        counts = self.word_counts(run.encode())
        if not rest:
            return counts
        # The last blank of the run joins what follows; the others stay a word of their own.
        ahead, joined = run[:-1], run[-1:]
        base, skip = counts[len(ahead.encode())], len(joined.encode())
        for word in self.word.findall(joined + rest):
            data = word.encode()
            own = self.word_counts(data)
            if word in ENDINGS:  # cut short, an ending is an apostrophe and a word
                own[2:-1] = [own[1] + n for n in self.word_counts(data[1:-1])[1:]]
            counts += [base + n for n in own[1 + skip:]]
            base, skip = base + own[-1], max(0, skip - len(data))
        return counts

    def prefix_counts(self, piece: str) -> list[int]:
        """Tokens in each byte prefix of a piece."""
        counts, done, at = [], 0, 0
        for found in self.special.finditer(piece):
            own = self.plain_counts(piece[at:found.end() - 1])  # up to its last character, a special token is ordinary text
            counts += [done + n for n in own]
            done += own[len(piece[at:found.start()].encode())] + 1
            at = found.end()
        return counts + [done + n for n in self.plain_counts(piece[at:])]

    def compute(self, piece: str) -> bytes:
        if piece[0] == " " and piece[1:].isalpha():
            return self.steps(piece, self.word_counts(piece.encode()))
        parts = PIECE.findall(piece)
        if len(parts) > 1:
            return b"".join(self[p[1:]] if p[0] == " " else self.compute(p) for p in parts)
        return self.steps(piece, self.prefix_counts(piece))

    @staticmethod
    def steps(piece: str, counts: list[int]) -> bytes:
        if not piece.isascii():
            ends, at = [0], 0
            for character in piece:
                at += len(character.encode())
                ends.append(at)
            counts = [counts[end] for end in ends]
        return array("b", map(sub, counts[1:], counts)).tobytes()


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounts:
    """The worker's own counter, kept between tasks."""
    return PrefixCounts(path)


def counts_of_prefixes(steps: bytes) -> np.ndarray:
    """Token counts of a text cut after 0, 1, 2, ... characters, from its stored steps."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])


def longest_prefix(steps: bytes, limit: int) -> int:
    """The most characters of a text that fit ``limit`` tokens."""
    return int(np.flatnonzero(counts_of_prefixes(steps) <= limit)[-1])


def token_prefixes(docs: DataFrame, path: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every prefix of every text with a byte-level vocabulary file.

    Returns ``doc_id, n_bytes, n_tokens, fitting_characters, steps``, one row per input row.
    ``steps`` holds one signed byte per character, the change of the count, and answers any later
    question about a cut or a budget (:func:`counts_of_prefixes`, :func:`longest_prefix`) without
    encoding again; ``fitting_characters`` answers it for ``limit`` tokens. Strings of special
    tokens in a text count as those tokens. A null text counts as empty and has no tokens. Other
    columns are ignored, repeated rows stay, and an empty table gives an empty result.
    """
    texts = id_and_text(docs, id_column, text_column)

    def run(batches):
        counter = prefix_counter(path)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            steps = [counter.of(t) for t in texts]
            rows = [(len(t.encode()), int(np.frombuffer(s, np.int8).sum(dtype=np.int64)), longest_prefix(s, limit)) for t, s in zip(texts, steps)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in zip(*rows)), pa.array(steps, pa.binary())],
                ["doc_id", "n_bytes", "n_tokens", "fitting_characters", "steps"])

    return texts.mapInArrow(run, f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes long, n_tokens long, fitting_characters long, steps binary")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens has each document, and how much of it fits a 1,024-token context?"""
    counts = token_prefixes(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), limit=1024)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "fitting_characters")
