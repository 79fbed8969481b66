"""Byte-pair encoding through a word lexicon, and decoding.

The corpus's frequent words are compiled, with their token ids, into a minimal acyclic transducer: words
share prefixes and suffixes, and the numbers on a word's arcs add up to its place in the list of ids.
Tasks map the file into memory and walk it for many words at once. Words that it lacks are merged
exactly, so the ids never depend on what the lexicon holds.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.common import read_table, stored
from flightops.llm.tokens import OUTPUT_BYTES, BytePairs, TextEncoder, blocks, tokenizer_path

LONGEST = 40  # bytes of a word in the lexicon


def frequent_words(docs: DataFrame, limit: int, text: str = "text") -> list[str]:
    """The most frequent words of the whole corpus, each with the space before it.

    Words of about equal counts come together or not at all, as long as there are no more than ``limit``.
    So the driver gets a short table of counts and then these words only, however many tasks there are.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        listed = lambda: pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})
        for frame in frames:
            for value in frame[text]:
                counts.update((value or "").split(" ")[1:])
            if len(counts) > 500_000:
                yield listed()
                counts.clear()
        yield listed()

    words = docs.select(text).mapInPandas(count, "word string, n long").where(F.octet_length("word").between(1, LONGEST - 1) & ~F.col("word").rlike(r"^\s|<"))
    counted = stored(words.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "words").withColumn("level", F.floor(8 * F.log2("n")))
    least, total = None, 0
    for row in sorted(counted.groupBy("level").agg(F.count("*").alias("words")).collect(), reverse=True):
        total += row.words
        if total > limit:
            break
        least = row.level
    return [] if least is None else [" " + row.word for row in counted.where(F.col("level") >= least).select("word").collect()]


def compile_words(words: dict[bytes, bytes]) -> bytes:
    """A minimal acyclic transducer from words to ids, as one block of bytes.

    Words are added in order. Once the next word leaves a branch, the states of that branch are final and
    are merged with equal ones. An arc carries how many words of its state come before it.
    """
    states: dict[tuple, int] = {}
    sizes: list[int] = []
    arcs_of: list[tuple[tuple[int, int], ...]] = []
    ends: list[bool] = []

    def settle(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if key not in states:
            states[key] = len(sizes)
            sizes.append(state[0] + sum(sizes[to] for _, to in state[1]))
            arcs_of.append(key[1])
            ends.append(state[0])
        return states[key]

    branch, before = [[False, []]], b""  # of each open state: whether a word ends here, and its arcs
    for word in sorted(words):
        shared = len(os.path.commonprefix([word, before]))
        while len(branch) > shared + 1:
            done = settle(branch.pop())
            branch[-1][1].append((before[len(branch) - 1], done))
        branch += [[False, []] for _ in word[shared:]]
        branch[-1][0] = True
        before = word
    while len(branch) > 1:
        done = settle(branch.pop())
        branch[-1][1].append((before[len(branch) - 1], done))
    start = settle(branch[0])

    keys, targets, skips = [], [], []
    for state, arcs in enumerate(arcs_of):
        skip = int(ends[state])
        for byte, to in arcs:
            keys.append(state << 8 | byte), targets.append(to), skips.append(skip)
            skip += sizes[to]
    outputs = [words[w] for w in sorted(words)]
    bounds = np.cumsum([0, *map(len, outputs)], dtype="<i8")
    parts = [np.array(p, dtype="<i8").tobytes() for p in (keys, targets, skips, ends)] + [bounds.tobytes(), b"".join(outputs)]
    return np.array([start, len(keys), len(ends), len(outputs)], dtype="<i8").tobytes() + b"".join(parts)


class Lexicon:
    """A compiled transducer, mapped from its file."""

    def __init__(self, path: str):
        raw = np.memmap(path, dtype=np.uint8, mode="r")
        self.start, arcs, states, words = raw[:32].view("<i8").tolist()
        self.keys, self.targets, self.skips, self.ends, self.bounds, at = *(None,) * 5, 32
        for name, size in (("keys", arcs), ("targets", arcs), ("skips", arcs), ("ends", states), ("bounds", words + 1)):
            setattr(self, name, raw[at : at + 8 * size].view("<i8"))
            at += 8 * size
        self.ids = raw[at:]

    def look_up(self, words: list[bytes]) -> dict[int, bytes]:
        """Ids of the words that the lexicon holds, by their place in ``words``."""
        if not words or not len(self.keys):
            return {}
        sizes = np.array([len(w) for w in words])
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        begins = np.cumsum(sizes) - sizes
        alive = np.flatnonzero((sizes > 0) & (sizes <= LONGEST))
        state, number, found = np.full(len(alive), self.start), np.zeros(len(alive), dtype=np.int64), {}
        for depth in range(LONGEST + 1):
            over = sizes[alive] == depth
            for i, n in zip(alive[over & (self.ends[state] > 0)].tolist(), number[over & (self.ends[state] > 0)].tolist()):
                found[i] = self.ids[self.bounds[n] : self.bounds[n + 1]].tobytes()
            alive, state, number = alive[~over], state[~over], number[~over]
            if not len(alive):
                break
            key = state << 8 | text[begins[alive] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            alive, state, number = alive[known], self.targets[arc[known]], number[known] + self.skips[arc[known]]
        return found


class LexiconEncoder(TextEncoder):
    """Looks words up in the lexicon before merging them."""

    def __init__(self, pairs: BytePairs, lexicon: Lexicon):
        super().__init__(pairs)
        self.lexicon = lexicon

    def known(self, pieces: list[str]) -> dict[str, bytes]:
        return {pieces[i]: ids for i, ids in self.lexicon.look_up([p.encode() for p in pieces]).items()}


def share_lexicon(spark: SparkSession, words: list[str], tokenizer: str) -> str:
    """Compile ``words`` and send the file to all executors, also to those that join later; returns its name."""
    ids = TextEncoder(BytePairs(tokenizer)).merge_all(words)
    with tempfile.NamedTemporaryFile(prefix="lexicon-", suffix=".bin", delete=False) as file:
        file.write(compile_words({w.encode(): i for w, i in zip(words, ids)}))
    spark.sparkContext.addFile(file.name)
    return os.path.basename(file.name)


def encode_and_decode(docs: DataFrame, tokenizer: str, words: int = 100_000, text: str = "text", keep: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, if ``keep``, ``ids`` and ``decoded``.

    Every whole text is encoded, and its ids are decoded again. ``ids`` are little-endian unsigned 32-bit
    integers. A null text counts as empty and has no ids. Special tokens in a text become their own ids.
    Existing columns with these names are replaced; an empty table gives an empty result.
    """
    name = share_lexicon(docs.sparkSession, frequent_words(docs, words, text), tokenizer)
    fields = "n_tokens:long,ids_sha256:string,decoded_sha256:string" + ",ids:binary,decoded:string" * keep

    @F.pandas_udf(f"struct<{fields}>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = BytePairs(tokenizer)
        encoder = LexiconEncoder(pairs, Lexicon(SparkFiles.get(name)))
        columns = [f.split(":")[0] for f in fields.split(",")]
        for texts in batches:
            for block in blocks(encoder.encode(texts), len, OUTPUT_BYTES):
                yield pd.DataFrame([described(ids, pairs) for ids in block], columns=columns, dtype=object)

    def described(ids: bytes, pairs: BytePairs) -> tuple:
        decoded = pairs.decode(np.frombuffer(ids, dtype="<u4"))
        row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        return (*row, ids, decoded) if keep else row

    others = [c for c in docs.columns if c not in {f.split(":")[0] for f in fields.split(",")}]
    return docs.select(*others, encode(F.col(text)).alias("_encoded")).select(*others, "_encoded.*")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(docs, tokenizer_path(), keep=False).drop("text")
