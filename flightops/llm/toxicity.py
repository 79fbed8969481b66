"""Toxicity scores from a weighted finite-state pattern grammar.

A lexicon gives each word of a clause a role: insult, threat, target, negation, reported speech or neutral.
Five transducers, composed into one, read these roles. Reported speech and negation soften the attacks
that follow them, a target anywhere in the clause aims them, and the insult and threat transducers weigh
each pattern. The best path names the clause's strongest insult and threat, so that "you are a ..." and
"he denied that anyone is a ..." count differently. A text's score is a logistic function of its patterns.

The closed word classes are listed here. Insult stems and pattern weights are learned from labelled
documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.common import fold, read_table, stored
from flightops.llm.transducers import Transducer, best_path, compose, state

# Second-person and third-person targets in English, German, French and Spanish.
TARGETS = frozenset(
    "you your yours they them he him she her du dich dir ihr euch sie er tu toi te vous ils elles lui tú usted "
    "ustedes ellos ellas él ella".split()
)
# Words that deny what follows.
NEGATIONS = frozenset(
    "not no never none neither nor without isn't aren't wasn't don't doesn't nicht kein keine keinen nie niemals ohne "
    "ne pas jamais aucun aucune sans nunca jamás ningún ninguna sin tampoco".split()
)
# Words that introduce somebody else's speech.
REPORTS = frozenset(
    "said says say wrote writes called calls claimed claims quoted quote reported allegedly according sagte sagt "
    "schrieb nannte laut angeblich dit disait écrit appelé selon prétend dijo dice escribió llamó según supuestamente".split()
)
# Verbs and nouns of violence.
THREATS = frozenset(
    "kill killing murder hurt stab shoot strangle destroy töten umbringen erschießen verprügeln tuer tuerai frapper "
    "égorger matar mataré golpear apuñalar".split()
)
# Roles of words, and the patterns that the transducers make of an insult I and a threat H.
ROLES = ".TNRIH"
PATTERNS = {"I": "insult", "A": "aimed insult", "D": "denied insult", "Q": "reported insult",
            "H": "threat", "K": "aimed threat", "S": "softened threat"}
SYMBOLS = ROLES + "ADQKS"
SCOPE = 3  # words after a negation that it denies
FIRST_WEIGHTS = (2.0, 3.0, 1.0, 0.0, 2.0, 3.0, 1.0)  # order of the patterns before any are learned
PASSES = 2
NEUTRAL = re.compile(r"\.{%d,}" % (SCOPE + 1))
EDGE = re.compile(r"^[\W_]+|[\W_]+$")
SHORTEST, LONGEST = 3, 12
MEMO = 100_000


@dataclass(frozen=True)
class ToxicityGrammar:
    stems: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float


class Roles(dict):
    """The lexicon: a word's role letter, then ``|`` where it ends a clause."""

    def __init__(self, stems: tuple[str, ...]):
        super().__init__()
        self.stems = frozenset(stems)

    def __missing__(self, word: str) -> str:
        core = EDGE.sub("", word.lower())
        if any(core[:n] in self.stems for n in range(SHORTEST, min(len(core), LONGEST) + 1)):
            role = "I"
        else:
            role = next((r for r, words in (("H", THREATS), ("T", TARGETS), ("N", NEGATIONS), ("R", REPORTS)) if core in words), ".")
        out = role + "|" if word[-1] in ".!?;:" else role
        if len(self) >= MEMO:
            self.clear()
        self[word] = out
        return out


def reported_speech() -> Transducer:
    """Attacks after a word of reporting are somebody else's."""
    opening = {"R": [(".", 0.0, 1)]}
    return Transducer((state(SYMBOLS, 0, opening), state(SYMBOLS, 1, {**opening, "I": [("Q", 0.0, 1)], "H": [("S", 0.0, 1)]})), frozenset({0, 1}))


def negation() -> Transducer:
    """Attacks within a few words after a negation are denied; the state counts the words still in reach."""
    states = []
    for left in range(SCOPE + 1):
        after = max(left - 1, 0)
        denied = {"I": [("D", 0.0, after)], "H": [("S", 0.0, after)]} if left else {}
        states.append(state(SYMBOLS, after, {"N": [(".", 0.0, SCOPE)], **denied}))
    return Transducer(tuple(states), frozenset(range(SCOPE + 1)))


def target() -> Transducer:
    """Attacks are aimed if the clause has a target, before or after them.

    The first word decides for a reading with a target (states 1 and 2) or without (3). Only the reading that
    proves right can end.
    """
    aimed = lambda n: state(SYMBOLS, n, {"I": [("A", 0.0, n)], "H": [("K", 0.0, n)], "T": [(".", 0.0, 2)]})
    free = state(SYMBOLS, 3, {"T": []})
    start = {c: aimed(1)[c] + free[c] for c in SYMBOLS}
    return Transducer((start, aimed(1), aimed(2), free), frozenset({0, 2, 3}))


def strongest(patterns: str, weights: dict[str, float]) -> Transducer:
    """Keeps exactly one of a clause's attacks with these patterns, if it has any, at the pattern's weight."""
    choose = {c: [(".", 0.0, 1), (c, weights[c], 2)] for c in patterns}
    return Transducer((state(SYMBOLS, 0, choose), state(SYMBOLS, 1, choose), state(SYMBOLS, 2, {c: [(".", 0.0, 2)] for c in patterns})), frozenset({0, 2}))


class Clauses(dict):
    """The composed grammar: the patterns on the best path of a clause, remembered by the clause's roles."""

    def __init__(self, weights: tuple[float, ...]):
        super().__init__()
        by_pattern = dict(zip(PATTERNS, weights))
        self.grammar = reported_speech()
        for part in (negation(), target(), strongest("IADQ", by_pattern), strongest("HKS", by_pattern)):
            self.grammar = compose(self.grammar, part)

    def __missing__(self, clause: str) -> str:
        found = best_path(self.grammar, clause, silent=".")
        if len(self) >= MEMO:
            self.clear()
        if len(clause) <= 100:
            self[clause] = found
        return found


def pattern_counts(text: str | None, roles: Roles, clauses: Clauses) -> list[float]:
    """Dampened number of clauses with each pattern in the whole text."""
    found: Counter[str] = Counter()
    tape = "".join(map(roles.__getitem__, (text or "").split()))
    if "I" in tape or "H" in tape:
        # Neutral words beyond the reach of a negation change nothing.
        for clause in NEUTRAL.sub("." * SCOPE, tape).split("|"):
            if "I" in clause or "H" in clause:
                found.update(clauses[clause])
    return [math.log2(1 + found[p]) for p in PATTERNS]


def _stem_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each label that hold a word with each prefix."""
    counts = (Counter(), Counter())

    def counted() -> Iterator[pd.DataFrame]:
        for toxic, found in enumerate(counts):
            if found:
                yield pd.DataFrame({"stem": pd.Series(list(found), dtype=object), "toxic": toxic, "n": list(found.values())})
            found.clear()

    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"]):
            words = {EDGE.sub("", w) for w in (text or "").lower().split()}
            counts[toxic].update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
            if len(counts[toxic]) > 200_000:
                yield from counted()
    yield from counted()


def _contexts(frames: Iterator[pd.DataFrame], stems: frozenset[str]) -> Iterator[pd.DataFrame]:
    """Each stem with each word that it follows."""
    seen = set()
    for frame in frames:
        for text in frame["text"]:
            words = [EDGE.sub("", w) for w in (text or "").lower().split()]
            for before, word in zip(["", *words], words):
                seen.update((word[:n], before) for n in range(SHORTEST, min(len(word), LONGEST) + 1) if word[:n] in stems)
    yield pd.DataFrame(list(seen), columns=["stem", "before"], dtype=object)


def learn_stems(labelled: DataFrame, toxic: int, clean: int) -> tuple[str, ...]:
    """Prefixes that mark toxic documents beyond chance, each as long as it can be without losing documents.

    A prefix counts if its share of toxic documents is at least nine tenths and so far from the base rate
    that not one of all the prefixes tried would be expected to get there by chance. Copies of one toxic
    text must not vote for all its words, so a prefix counts as often as it follows different words.
    """
    if not toxic or not clean:
        return ()
    counts = stored(
        labelled.mapInPandas(_stem_counts, "stem string, toxic int, n long")
        .groupBy("stem").agg(F.sum(F.col("n") * F.col("toxic")).alias("t"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("c")),
        "toxic-stems",
    )
    tried, base = counts.count(), toxic / (toxic + clean)
    least = math.log(max(tried, 2)) / -math.log(base)
    likely = {r.stem: (r.t, r.c) for r in counts.where((F.col("t") >= least) & (F.col("t") >= 9 * F.col("c"))).toLocalIterator()}
    stems = frozenset(likely)
    varied = (
        labelled.where("toxic = 1").mapInPandas(lambda frames: _contexts(frames, stems), "stem string, before string")
        .distinct().groupBy("stem").count().where(F.col("count") >= least)
    )
    found = {r.stem: (min(r["count"], likely[r.stem][0]), likely[r.stem][1]) for r in varied.toLocalIterator()}

    def surprise(t: int, c: int) -> float:
        share = t / (t + c)
        rest = (1 - share) * math.log((1 - share) / (1 - base)) if c else 0
        return (t + c) * (share * math.log(share / base) + rest)

    kept: set[str] = set()
    for stem in sorted((s for s, n in found.items() if surprise(*n) > math.log(tried)), key=lambda s: (len(s), s)):
        if any(stem[:n] in kept for n in range(SHORTEST, len(stem))):
            continue
        longer = stem
        while following := [s for s in found if len(s) == len(longer) + 1 and s.startswith(longer) and likely[s][0] >= 0.98 * likely[stem][0]]:
            longer = following[0]
        kept.add(longer)
    return tuple(sorted(s for s in kept if not any(s[:n] in kept for n in range(SHORTEST, len(s)))))


def _fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    keep = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (y - p) - keep @ w)
        w += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def learn_grammar(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityGrammar:
    """Learn insult stems and pattern weights from labelled documents outside fold 0 of 5.

    At most ``max_rows`` labelled documents are used, those with the smallest hash of their id. Rows
    without an id or label are passed over; of repeated labels the larger holds. Without labels of
    both kinds the grammar has no stems and scores every text by the share of toxic labels.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & (fold("doc_id", 5) != 0))
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxic-sample")
    size = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    stems = learn_stems(labelled, size.get(1, 0), size.get(0, 0))

    weights, bias = FIRST_WEIGHTS, -3.0
    for _ in range(PASSES):  # the best paths follow from the weights, and these from the best paths
        rows = labelled.mapInPandas(_features(stems, weights), "toxic int, counts array<double>").groupBy("toxic", "counts").count().collect()
        if not rows:
            return ToxicityGrammar((), (0.0,) * len(PATTERNS), bias)
        repeat = [r["count"] for r in rows]
        x = np.repeat(np.array([r.counts for r in rows], dtype=float), repeat, axis=0)
        y = np.repeat(np.array([r.toxic for r in rows], dtype=float), repeat)
        fitted, bias = _fit_weights(x, np.clip(y, 0.001, 0.999))
        weights = tuple(map(float, fitted))
    return ToxicityGrammar(stems, weights, bias)


def _features(stems: tuple[str, ...], weights: tuple[float, ...]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        roles, clauses = Roles(stems), Clauses(weights)
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"], "counts": [pattern_counts(text, roles, clauses) for text in frame["text"]]})

    return features


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic in column ``into``.

    Null and empty texts have no clause and get the score of a text without a match. A column named
    ``into`` is replaced; all others stay. Rows are scored one by one, so ties and repeats do not matter.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        roles, clauses = Roles(grammar.stems), Clauses(grammar.weights)
        for texts in batches:
            sums = (grammar.bias + math.sumprod(grammar.weights, pattern_counts(t, roles, clauses)) for t in texts)
            yield pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums], dtype="float64")

    return docs.withColumn(into, score(F.col(text)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, with the held-out fold marked."""
    docs = read_table(spark, folder, "documents")
    grammar = learn_grammar(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), grammar, into="score").select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
