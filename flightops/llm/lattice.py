"""Language-model scores from a lattice of subwords.

A word's probability is the sum over all ways to build it: from pieces of an existing subword vocabulary,
and, for words seen in training, as a whole. A forward recursion in log space adds them up. Piece and
word probabilities come from the training documents alone.

Whole words have a probability per language. A text's language is not given to the model: its
probability is the sum over all languages.

Each distinct word is scored once for the whole corpus. A block of documents sends its distinct words
with the documents that hold them, never the texts, and gets the words' scores back.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.common import ASCII_LOWER, fold, read_table, stored, words_of
from flightops.llm.tokens import tokenizer_path

END = "\n"  # the token that ends a text; no word can equal it
LONGEST = 16  # characters of a piece
BLOCK = 4000  # documents


def vocabulary(path: str) -> dict[str, float]:
    """Lower-case pieces of a sentencepiece vocabulary with their scores as natural logarithms.

    Vocabularies from merges score a piece by its negated rank; those become a Zipf law over the ranks.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[str, float] = {}
    for n in range(model.get_piece_size()):
        piece = model.id_to_piece(n).replace("▁", "").translate(ASCII_LOWER)
        if piece and len(piece) <= LONGEST and not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n)):
            scores[piece] = max(scores.get(piece, -math.inf), model.get_score(n))
    if min(scores.values(), default=0) < -100:
        scores = {p: -math.log(2 - s) for p, s in scores.items()}
    total = math.log(sum(map(math.exp, scores.values())))
    return {p: s - total for p, s in scores.items()}


class Lattice:
    """All segmentations of words into pieces, with log probabilities."""

    def __init__(self, pieces: dict[str, float], more: float = 0.6):
        """``more``: the probability that another piece follows a piece."""
        self.pieces, self.more, self.stop = pieces, math.log(more), math.log(1 - more)
        self.unknown = min(pieces.values(), default=0.0) - math.log(0x110000)

    def arcs(self, word: str) -> list[list[tuple[int, float]]]:
        """For each end in the word, where the pieces that end there begin, and their scores."""
        get, more, arcs = self.pieces.get, self.more, []
        for end in range(1, len(word) + 1):
            ways = [(a, p + more) for a in range(end - LONGEST if end > LONGEST else 0, end) if (p := get(word[a:end])) is not None]
            arcs.append(ways if ways and ways[-1][0] == end - 1 else [*ways, (end - 1, self.unknown + more)])
        return arcs

    def forward(self, arcs: list[list[tuple[int, float]]]) -> list[float]:
        """Log probability of each beginning of a word, summed over its segmentations."""
        sums, exp, log = [0.0], math.exp, math.log
        for ways in arcs:
            parts = [sums[a] + p for a, p in ways]
            top = max(parts)
            sums.append(top if len(parts) == 1 else top + log(sum([exp(x - top) for x in parts])))
        return sums

    def score(self, word: str) -> float:
        return self.forward(self.arcs(word))[-1] - self.more + self.stop

    def count(self, word: str, counts: dict[str, float]) -> None:
        """Add the expected number of uses of each piece in the word, by a backward recursion over the same arcs."""
        arcs = self.arcs(word)
        sums, exp = self.forward(arcs), math.exp
        share = [0.0] * len(word) + [1.0]
        for end in range(len(word), 0, -1):
            if used := share[end]:
                for a, p in arcs[end - 1]:
                    part = used * exp(sums[a] + p - sums[end])
                    share[a] += part
                    piece = word[a:end]
                    counts[piece] = counts.get(piece, 0.0) + part


def train_pieces(words: DataFrame, pieces: dict[str, float]) -> Lattice:
    """One step of expectation maximisation from the vocabulary's own scores over the distinct ``words``.

    Each word counts once. The result has an entry for each
    piece of the vocabulary at most.
    """
    start = Lattice(pieces)

    def expect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, float] = {"": 0.0}
        for frame in frames:
            counts[""] += len(frame)
            for word in frame["word"]:
                start.count(word, counts)
            if len(counts) > 200_000:  # characters outside the vocabulary
                counts = {p: n for p, n in counts.items() if p in pieces or not p}
        yield pd.DataFrame([(p, n) for p, n in counts.items() if p in pieces or not p], columns=["piece", "n"])

    found = {r.piece: r.n for r in words.select("word").mapInPandas(expect, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    total_words = found.pop("", 0.0)
    used = sum(found.values())
    if not used:
        return start
    total = used + 0.01 * len(pieces)
    scores = {p: math.log((found.get(p, 0.0) + 0.01) / total) for p in pieces}
    return Lattice(scores, more=min(0.99, max(0.01, 1 - total_words / used)))


def _block_words(frames: Iterator[pd.DataFrame], groups: int) -> Iterator[pd.DataFrame]:
    """Per block of documents: each distinct word with the places of the documents that hold it, once per occurrence.

    A row without a word lists the block's document ids.
    """
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    for frame in frames:
        for first in range(0, len(frame), BLOCK):
            part, block = frame.iloc[first : first + BLOCK], block + 1
            numbers: dict[bytes, int] = {END.encode(): 0}
            tokens = []
            for text in part["text"]:
                tokens.append(np.array([0, *[numbers.setdefault(w, len(numbers)) for w in words_of(text)]], dtype=np.int32))
            doc = np.repeat(np.arange(len(part), dtype="<u2"), [len(t) for t in tokens])
            word = np.concatenate(tokens)
            order = np.argsort(word, kind="stable")
            doc, cuts = doc[order], np.cumsum(np.bincount(word)).tolist()
            group = part["group"].to_numpy(dtype=np.int64)[doc]
            trained = {f"t{g}": np.add.reduceat((group == g).astype(np.int64), [0, *cuts[:-1]]) for g in range(groups)}
            raw = doc.tobytes()
            yield pd.DataFrame({"word": pd.Series([w.decode() for w in numbers], dtype=object), "block": block, **trained, "docs": [raw[2 * a : 2 * b] for a, b in zip([0, *cuts], cuts)]})
            ids = [None if pd.isna(i) else int(i) for i in part["doc_id"]]
            yield pd.DataFrame({"word": [None], "block": block, **dict.fromkeys(trained, 0), "docs": [json.dumps(ids).encode()]})


def score_texts(docs: DataFrame, vocabulary_path: str, train: Column, language: str = "lang", languages: int = 7) -> DataFrame:
    """``doc_id``, token counts, ``base_score`` and ``score`` of every whole text.

    The model learns from the rows where ``train`` holds; the most frequent ``languages`` in the column of
    that name are told apart, all others and nulls count as one. Words are runs of characters other than
    ASCII white space, with ASCII letters in lower case; each text ends with one more token. A null text has
    only that. Repeated rows give a row each. Other columns do not matter. Without training rows every word
    comes from the lattice.
    """
    trained = docs.where(train)
    named = trained.where(F.col(language).isNotNull()).groupBy(language).count().orderBy(F.desc("count"), language).limit(languages).collect()
    groups = range(len(named) + 1)
    group = F.lit(len(named))
    for g, row in enumerate(named):
        group = F.when(F.col(language) == row[language], g).otherwise(group)
    counts = ", ".join(f"t{g} long" for g in groups)
    held = stored(
        docs.select("doc_id", "text", F.when(train, group).otherwise(-1).alias("group"))
        .mapInPandas(lambda frames: _block_words(frames, len(groups)), f"word string, block long, {counts}, docs binary"),
        "block-words",
    )
    each = [f"t{g}" for g in groups]
    words = stored(
        held.where("word IS NOT NULL").groupBy("word").agg(*(F.sum(t).alias(t) for t in each)).withColumn("c", sum(F.col(t) for t in each)), "words"
    )
    total = words.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count_if(F.col("c") > 0).alias("v"), F.count_if(F.col("c") == 1).alias("once"),
        F.array(*(F.coalesce(F.sum(t), F.lit(0)) for t in each)).alias("by_group"),
        F.array(*(F.coalesce(F.sum(F.when(F.col("word") == END, F.col(t))), F.lit(0)) for t in each)).alias("texts"),
    ).first()
    # Words seen once are the best examples of words not seen yet.
    lattice = train_pieces(words.where((F.col("c") == 1) & (F.col("word") != END)), vocabulary(vocabulary_path))
    new = min(0.5, max(total.once, 1) / max(total.n, 2))
    prior = [math.log((n + 0.1) / (sum(total.texts) + 0.1 * len(groups))) for n in total.texts]

    @F.pandas_udf("float")
    def build(word: pd.Series) -> pd.Series:
        return pd.Series([-math.inf if w == END else lattice.score(w) for w in word], dtype="float32")

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        listed = rows["built"].isna()
        ids = json.loads(rows.loc[listed, "docs"].iloc[0])
        rows = rows[~listed]
        doc = np.frombuffer(b"".join(rows["docs"]), dtype="<u2")
        times = rows["docs"].str.len().to_numpy() // 2
        add = lambda values: np.bincount(doc, np.repeat(values, times), len(ids))
        seen = rows[each].to_numpy(dtype=float)
        c, built = seen.sum(axis=1), rows["built"].to_numpy(dtype=float) + math.log(new)
        sums = []
        for g in groups:
            share = 0.9 * seen[:, g] / max(total.by_group[g], 1) + 0.1 * c / max(total.n, 1)
            with np.errstate(divide="ignore"):
                sums.append(prior[g] + add(np.logaddexp(np.log((1 - new) * share), built).clip(min=-1e30)))
        return pd.DataFrame({
            "doc_id": pd.array(ids, dtype="Int64"), "n_tokens": np.bincount(doc, minlength=len(ids)), "n_known": add(c > 0).astype(np.int64),
            "train_tokens": total.n, "base_score": add(np.log10((c + 0.1) / (total.n + 0.1 * (total.v + 1)))),
            "score": np.logaddexp.reduce(sums, axis=0) / math.log(10),
        })

    scored = words.select("word", *each, build("word").alias("built"))
    return held.drop(*each).join(scored, "word", "left").drop("word").groupBy("block").applyInPandas(
        add_up, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of the documents."""
    held_out = fold("doc_id", 10) == 0
    scores = score_texts(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
