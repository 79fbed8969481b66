"""Chat transcripts to canonical turns.

A transcript is plain text in which speakers are marked in many ways or, at times, not at all. A hidden
Markov model reads it line by line: each state is a role that begins or goes on speaking, and each line
shows a speaker marker and some features. Viterbi's method recovers the roles; lines of one turn are then
joined and rendered in one form.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# A marker: a short label with a sign after it, or alone on its line in brackets or as a heading.
MARKER = re.compile(r"^\s*(?:#{1,4}\s*|\*\*|[<\[(]\|?\s*)?([^\W\d_]{1,12})(?:\s?\d{1,3})?\s*(?:\|?[>\])]|\*\*)?\s*([:>\-–]|(?<=[>\])*])|$)\s*")


def marker(line: str) -> tuple[str, str]:
    """The line's speaker label with its sign, in lower case, or nothing, and the rest of the line."""
    found = MARKER.match(line)
    if not found or not (found[2] or line.lstrip()[:1] in "#<[(*"):
        return "", line
    return found[1].lower() + found[2], line[found.end() :]


def features(lines: list[str]) -> list[tuple[str, str]]:
    """Per line: its speaker label, and whether a blank line, a question or other text comes before."""
    shown, before = [], "first"
    for line in lines:
        label, rest = marker(line)
        shown.append((label, "blank" if not line.strip() else before))
        before = "gap" if not line.strip() else "question" if rest.rstrip().endswith("?") else "text"
    return shown


@dataclass(frozen=True)
class SpeakerModel:
    """Log probabilities; states are numbered role * 2 + (0 if the role begins, 1 if it goes on)."""

    start: tuple[float, ...]
    steps: tuple[tuple[float, ...], ...]
    labels: tuple[dict[str, float], ...]
    places: tuple[dict[str, float], ...]

    def said(self, line: str, role: int) -> str:
        """The line without its label, if that is one by which this role is known to begin; else the whole line."""
        label, rest = marker(line)
        begins = self.labels[2 * role].get(label)
        return rest if begins is not None and all(begins > self.labels[s][label] for s in (1, 3, 5)) else line

    def roles(self, lines: list[str]) -> list[int]:
        """The likeliest states of all lines together."""
        scores, back = None, []
        for label, place in features(lines):
            shown = [self.labels[s].get(label, self.labels[s]["?"]) + self.places[s].get(place, -9.0) for s in range(6)]
            if scores is None:
                scores = [a + b for a, b in zip(self.start, shown)]
                continue
            best = [max(range(6), key=lambda a: scores[a] + self.steps[a][b]) for b in range(6)]
            scores = [scores[a] + self.steps[a][b] + shown[b] for b, a in enumerate(best)]
            back.append(best)
        if scores is None:
            return []
        path = [max(range(6), key=scores.__getitem__)]
        for best in reversed(back):
            path.append(best[path[-1]])
        return path[::-1]


def learn_speakers(transcripts: DataFrame, text: str = "transcript", states: str = "states", labels: int = 200) -> SpeakerModel:
    """Count a model from transcripts whose lines have known states.

    The ``labels`` most frequent speaker labels are told apart. Transcripts that are null, or whose number
    of states differs from their number of lines, are passed over.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[tuple[str, int, str]] = Counter()
        for frame in frames:
            for whole, known in zip(frame[text], frame[states]):
                lines = (whole or "").split("\n")
                if known is None or len(known) != len(lines):
                    continue
                for (label, place), state in zip(features(lines), known):
                    seen["label", state, label] += 1
                    seen["place", state, place] += 1
                seen["start", known[0], ""] += 1
                seen.update(("step", a, str(b)) for a, b in zip(known, known[1:]))
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["kind", "state", "value", "n"])

    counted = transcripts.select(text, states).mapInPandas(count, "kind string, state int, value string, n long").groupBy("kind", "state", "value").agg(F.sum("n").alias("n"))
    counts: dict[tuple[str, int], dict[str, int]] = defaultdict(dict)
    # Six states with as many labels each bound what comes to the driver.
    for row in counted.orderBy(F.col("kind") == "label", F.desc("n"), "value", "state").limit(6 * labels).collect():
        counts[row.kind, row.state][row.value] = row.n

    def logs(seen: dict[str, int], values: list[str]) -> dict[str, float]:
        total = sum(seen.values()) + 0.1 * len(values)
        return {v: math.log((seen.get(v, 0) + 0.1) / total) for v in values}

    known = sorted({v for (kind, _), seen in counts.items() if kind == "label" for v in seen} | {"?"})
    starts = {str(s): counts["start", s].get("", 0) for s in range(6)}
    numbers = [str(s) for s in range(6)]
    return SpeakerModel(
        tuple(logs(starts, numbers).values()),
        tuple(tuple(logs(counts["step", s], numbers).values()) for s in range(6)),
        tuple(logs(counts["label", s], known) for s in range(6)),
        tuple(logs(counts["place", s], ["first", "blank", "gap", "question", "text"]) for s in range(6)),
    )


def turns(transcript: str | None, model: SpeakerModel) -> list[tuple[str, str]]:
    """Role and text of each turn; speakers' labels and blank lines around a turn are left out.

    Words that only look like a label, as in "Well - maybe", stay.
    """
    lines = (transcript or "").split("\n") if (transcript or "").strip() else []
    found: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, model.roles(lines)):
        role = ROLES[state // 2]
        if state % 2 == 0 or not found or found[-1][0] != role:
            found.append((role, [model.said(line, state // 2)]))
        else:
            found[-1][1].append(line)
    return [(role, body) for role, body in ((r, "\n".join(b).strip()) for r, b in found) if body]


def render(spoken: list[tuple[str, str]]) -> str:
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in spoken)


def format_transcripts(transcripts: DataFrame, model: SpeakerModel, text: str = "transcript") -> DataFrame:
    """``transcripts`` with their ``turns`` (role and text) and the ``rendered`` conversation.

    A null or blank transcript has no turns and renders as an empty text. Existing columns with these two
    names are replaced. Each row is read on its own, so repeated rows do not matter.
    """

    @F.pandas_udf("struct<turns:array<struct<role:string,text:string>>,rendered:string>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spoken = [turns(t, model) for t in batch]
            yield pd.DataFrame({"turns": [[{"role": r, "text": t} for r, t in s] for s in spoken], "rendered": [render(s) for s in spoken]})

    others = [c for c in transcripts.columns if c not in ("turns", "rendered")]
    return transcripts.select(*others, read(F.col(text)).alias("_read")).select(*others, "_read.*")
