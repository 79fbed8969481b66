"""Byte-level byte-pair encoding of whole texts, exact and in bulk.

A text is cut before each single space, where no token can reach across. The pieces, mostly words,
recur often, so their ids are kept per task. New pieces of a batch are merged together in NumPy.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import regex

PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BEFORE_WORDS = regex.compile(r"(?= [^\s\x1c-\x1f])")
AFTER_WORDS = regex.compile(r"(?<=[^\s\x1c-\x1f])[ \n]")
MEMO = 200_000  # pieces that a task remembers,
LONGEST = 100  # each of at most so many characters
BLOCK = 1 << 18  # characters that are split at once
OUTPUT_BYTES = 1 << 22  # ids that a task hands back at once
NO_MERGE = 1 << 30

Row = TypeVar("Row")


def blocks(rows: Iterable[Row], size: Callable[[Row], int], limit: int) -> Iterator[list[Row]]:
    """``rows`` in lists that end once their sizes reach ``limit``."""
    block, total = [], 0
    for row in rows:
        block.append(row)
        total += size(row)
        if total >= limit:
            yield block
            block, total = [], 0
    if block:
        yield block


def slices(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` in parts of about ``BLOCK`` characters that no token reaches across, and whether each is the last."""
    start = 0
    while len(text) - start > BLOCK and (cut := AFTER_WORDS.search(text, start + BLOCK)):
        yield text[start : cut.start()], False
        start = cut.start()
    yield text[start:], True


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable letter by which vocabulary files write each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}


class BytePairs:
    """Vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.text_of = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, n in vocab.items():
            self.text_of[n] = token.encode() if token in self.special else bytes(letters[c] for c in token)
        self.text_of = [next((s.encode() for s, k in self.special.items() if k == n), b) for n, b in enumerate(self.text_of)]
        self.of_byte = np.zeros(256, dtype=np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * NO_MERGE + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two neighbours, NO_MERGE if there is none."""
        key = left * NO_MERGE + right
        spot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[spot] == key, self.ranks[spot], NO_MERGE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of ids of each word.

        Every word takes its best merge at once, everywhere it applies, until no word has one left.
        """
        sizes = np.array([len(w) for w in words])
        ids = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_ids, done_word, done_at = [], [], []
        at = np.arange(len(ids))
        same = np.append(word[1:] == word[:-1], False)
        rank = np.append(self._rank(ids[:-1], ids[1:]), NO_MERGE)
        rank[~same] = NO_MERGE
        while len(ids):
            starts = np.flatnonzero(np.append(True, ~same[:-1]))
            least = np.minimum.reduceat(rank, starts)
            best = np.repeat(least, np.diff(np.append(starts, len(ids))))
            ended = best == NO_MERGE
            done_ids.append(ids[ended]), done_word.append(word[ended]), done_at.append(at[ended])
            take = np.flatnonzero((rank == best) & ~ended)
            close = np.diff(take) == 1
            if close.any():  # of equal neighbours such as "aaa", every second pair from the left
                first = np.maximum.accumulate(np.where(np.append(True, ~close), np.arange(len(take)), 0))
                take = take[(np.arange(len(take)) - first) % 2 == 0]
            ids[take] = self.merged[rank[take]]
            same[take] = same[take + 1]
            stay = ~ended
            stay[take + 1] = False
            place = np.cumsum(stay) - 1
            new = place[take]
            ids, word, at, same, rank = ids[stay], word[stay], at[stay], same[stay], rank[stay]
            for left in (new, new[(new > 0)] - 1):
                left = left[left < len(ids) - 1]
                rank[left] = np.where(same[left], self._rank(ids[left], ids[left + 1]), NO_MERGE)
            rank[-1:] = NO_MERGE
        order = np.argsort(np.concatenate(done_at)) if done_at else np.zeros(0, dtype=int)
        flat = np.concatenate(done_ids)[order].astype("<u4") if done_ids else np.zeros(0, dtype="<u4")
        return flat, np.bincount(np.concatenate(done_word), minlength=len(words)) if done_word else np.zeros(len(words), dtype=int)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


class TextEncoder:
    """Encodes texts to the bytes of their ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.memo: dict[str, bytes | None] = {}

    def known(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces that need no merging; a lexicon can override this."""
        return {}

    def _learn(self, pieces: Iterable[str]) -> None:
        """Put the ids of new pieces into the memo; None marks a piece that must not be cut off."""
        plain = []
        for piece in pieces:
            if piece[:1] == " " and (len(piece) == 1 or piece[1].isspace()):
                self.memo[piece] = None
            else:
                plain.append(piece)
        found = self.known(plain)
        self.memo.update(found)
        plain = [p for p in plain if p not in found]
        if plain:
            self.memo.update(zip(plain, self.merge_all(plain)))

    def merge_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, split by the pattern and merged."""
        words, counts, special = [], [], {}
        for text in texts:
            before = len(words)
            for part in self.pairs.special_split.split(text) if "<" in text and self.pairs.special_split else (text,):
                if part in self.pairs.special:
                    special[len(words)] = self.pairs.special[part]
                    words.append(b"\0")
                else:
                    words += [w.encode() for w in PRETOKENS.findall(part)]
            counts.append(len(words) - before)
        if not words:
            return [b""] * len(texts)
        merged = [self.pairs.merge(group) for group in blocks(words, len, BLOCK)]
        flat, sizes = (np.concatenate(part) for part in zip(*merged))
        ends = np.append(0, np.cumsum(sizes))
        for word, n in special.items():
            flat[ends[word]] = n
        cuts = (4 * ends[np.append(0, np.cumsum(counts))]).tolist()
        raw = flat.tobytes()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encode_block(self, texts: list[str]) -> Iterator[bytes]:
        memo = self.memo
        if len(memo) > MEMO:
            memo.clear()
        cut = []
        for text in texts:
            head, *rest = text.split(" ")
            cut.append([head, *[" " + w for w in rest]])
        new = set().union(*cut).difference(memo)
        self._learn(new)
        for text, pieces in zip(texts, cut):
            ids = [memo[p] for p in pieces]
            if None in ids:  # several spaces in a row stay with the word before them
                head, *rest = BEFORE_WORDS.split(text)
                more = set(rest).difference(memo)
                self._learn(more)
                new |= more
                ids = [*self.merge_all([head]), *[memo[p] for p in rest]]
            yield b"".join(ids)
        for piece in new:
            if len(piece) > LONGEST:
                del memo[piece]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text in turn; a null text has none."""
        ids = []
        for block in blocks((part for text in texts for part in slices(text or "")), lambda part: len(part[0]), BLOCK):
            for found, (_, last) in zip(self._encode_block([text for text, _ in block]), block, strict=True):
                ids.append(found)
                if last:
                    yield b"".join(ids)
                    ids = []


class RankEncoder(TextEncoder):
    """The same ids, with new pieces merged by tiktoken; for vocabularies whose ids follow the merges."""

    def __init__(self, pairs: BytePairs):
        import tiktoken

        super().__init__(pairs)
        special = set(pairs.special.values())
        ranks = {token: n for n, token in enumerate(pairs.text_of) if n not in special}
        self.merger = tiktoken.Encoding("ranks", pat_str=PRETOKENS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.array([len(token) for token in pairs.text_of])

    def known(self, pieces: list[str]) -> dict[str, bytes]:
        """Pieces that open with one space are merged as one text, since no token reaches across them."""
        pieces = [p for p in pieces if p[:1] == " " and "<" not in p]
        if not pieces:
            return {}
        ids = np.array(self.merger.encode_ordinary("".join(pieces)), dtype="<u4")
        ends = np.cumsum([len(p.encode()) for p in pieces])
        cuts = [0, *(4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="right")).tolist()]
        raw = ids.tobytes()
        return {p: raw[a:b] for p, a, b in zip(pieces, cuts, cuts[1:])}
