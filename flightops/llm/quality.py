"""Quality rules whose thresholds follow each language and source.

Texts are measured with built-in functions only. Mergeable quantile sketches per language and source
turn the measured ratios into fences, which are joined back to judge each document against its own
kind. Sources with few texts, or with much junk, are held to their language, and languages to all texts.
Only the few texts that break a fixed base rule fail whatever their kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.common import read_table, stored

SPACES = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
# Ratios under adaptive rules, each with the least spread that a language and source is taken to have.
# Without it, a source of spotless texts would reject a text for a single symbol.
RATIOS = {
    "symbol_share": (lambda m: m["n_symbols"] / m["word_chars"], 0.01),
    "repeat_line_share": (lambda m: m["n_dup_lines"] / m["n_lines"], 0.1),
    "repeat_word_share": (lambda m: m["n_repeat_words"] / m["n_words"], 0.08),
    "word_length": (lambda m: m["word_chars"] / m["n_words"], 0.75),
}
# A text fails beyond the median plus so many interquartile ranges.
SPREADS = 6.0
# A kind with fewer texts has no fences of its own, and no fence lies further out than so many times the
# distance from median to fence in the wider kind.
FEW_TEXTS = 30
SLACK = 1.5


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text."""
    hashed = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
        )
    )
    repeated = lambda s: F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"]))
    covered = F.flatten(F.transform(_bind(hashed, repeated), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def measures(text: str = "text") -> Column:
    """The measures of one text as a struct of longs; a null text has no words.

    ``n_lines`` counts lines with a word. Windows and lines are compared by 64-bit hash.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, SPACES), lambda w: w != "")
    lines = F.transform(F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x))
    by_word = _bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
    ))
    by_line = _bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
    ))
    return _bind(F.struct(by_word.alias("w"), by_line.alias("l")), lambda m: F.struct(
        m["w"]["n_words"].alias("n_words"), m["w"]["word_chars"].alias("word_chars"),
        F.length(F.regexp_replace(whole, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        m["l"]["n_dup_lines"].alias("n_dup_lines"), m["w"]["n_repeat_words"].alias("n_repeat_words"), m["l"]["n_lines"].alias("n_lines"),
    ))


def base_failed(m: Column) -> Column:
    """Fewer than 50 words, or over half of them in repeated three-word windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def fences(measured: DataFrame, keys: tuple[str, ...] = ("lang", "source"), m: str = "measures") -> DataFrame:
    """One row per language and source: the largest accepted value of each ratio.

    Quantiles come from sketches that Spark builds per partition and merges, so a source that holds a
    third of all rows costs no more than any other. Texts without words take no part. ``keys`` go from
    the widest kind to the narrowest; each kind is held to the one around it. Only the length of words is
    a language's own, however far it lies from that of others.
    """
    column = F.col(m)
    sketched = stored(measured.where(column["n_words"] > 0).rollup(*keys).agg(
        F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("_texts"),
        *(F.percentile_approx(ratio(column), [0.25, 0.5, 0.75], 10_000).alias(f"_{name}") for name, (ratio, _) in RATIOS.items()),
    ), "quality-sketches")

    def beyond(name: str, times: float) -> Column:
        low, middle, high = (F.col(f"_{name}")[i] for i in range(3))
        return middle + times * SPREADS * F.greatest(high - low, F.lit(RATIOS[name][1]))

    level = lambda n: sketched.where(F.col("_level") == (1 << len(keys) - n) - 1)
    held = level(0).select(F.struct(*(beyond(x, 1).alias(x) for x in RATIOS)).alias("fence"), F.struct(*(beyond(x, SLACK).alias(x) for x in RATIOS)).alias("limit"))
    for n, key in enumerate(keys, 1):
        wide = held.select(*(F.col(k).alias(f"_wide_{k}") for k in keys[: n - 1]), F.col("fence").alias("_fence"), F.col("limit").alias("_limit"))
        same = F.lit(True)
        for k in keys[: n - 1]:
            same = same & F.col(k).eqNullSafe(F.col(f"_wide_{k}"))

        def bound(name: str, times: float, around: str) -> Column:
            own = beyond(name, times)
            free = key == "lang" and name == "word_length"
            return F.when(F.col("_texts") < FEW_TEXTS, F.col(around)[name]).otherwise(own if free else F.least(own, F.col("_limit")[name])).alias(name)

        held = level(n).join(wide, same).select(
            *keys[:n], F.struct(*(bound(x, 1, "_fence") for x in RATIOS)).alias("fence"), F.struct(*(bound(x, SLACK, "_limit") for x in RATIOS)).alias("limit")
        )
    return held.select(*keys, "fence")


def judge(measured: DataFrame, keys: tuple[str, ...] = ("lang", "source"), m: str = "measures") -> DataFrame:
    """``measured`` with the booleans ``base_failed`` and ``kept``.

    A text is kept if it passes the base rules and no ratio lies beyond the fence for its language and
    source. Nulls in these columns form a kind of their own. Repeated rows are judged alike; an empty
    table gives an empty result. The keys and columns of these two names are replaced.
    """
    limits = fences(measured, keys, m).select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("fence").alias("_fence"))
    same = F.lit(True)
    for k in keys:
        same = same & measured[k].eqNullSafe(limits[f"_{k}"])
    column, fence = F.col(m), F.col("_fence")
    within = F.lit(True)
    for name, (ratio, _) in RATIOS.items():
        within = within & (ratio(column) <= fence[name])
    return (
        measured.join(limits, same, "left")
        .withColumns({"base_failed": base_failed(column), "kept": F.when(base_failed(column), False).otherwise(F.coalesce(within, F.lit(False)))})
        .drop("_fence", *(f"_{k}" for k in keys))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    measured = stored(docs.select("doc_id", "lang", "source", measures().alias("measures")), "quality-measures")
    return judge(measured).select("doc_id", *(f"measures.{name}" for name in MEASURES[:5]), "base_failed", "kept")
