"""Quality filtering by weak supervision.

Simple rules look at the shape of a text and vote "clean" or "junk", or
abstain.  No rule is trusted by itself: expectation-maximisation estimates how
often each rule is right about clean and about junk texts, from how the rules
agree over the whole table.  A text stays if the votes, weighted by these
accuracies, make it more likely clean than junk.

Texts are read and judged by Spark's own functions only.  The fit needs just
the number of texts for each combination of votes, of which there are at most
3 to the power of the number of rules, whatever the size of the table.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read, stored
from shoplens.llm.words import SPACES, let, words

SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]"
PUNCTUATION = "[!-/:-@\\[-`{-~]"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: A vote is 1 (clean), -1 (junk) or 0 (abstains).  For each rule: the value
#: looked at, the bound of clean texts and the bound of junk; between the two,
#: and where the value is null, the rule abstains.
RULES = {
    "symbols_per_word": (0.02, 0.1),
    "repeated_share": (0.03, 0.15),
    "repeated_lines_share": (0.05, 0.3),
    "capitals_share": (0.1, 0.4),
    "punctuation_share": (0.05, 0.12),
    "distance_from_usual_word": (2.0, 5.0),
}
STEPS = 200


def _repeated_words(ws: Column) -> Column:
    """How many words of the array ``ws`` lie in a window that occurs twice or more."""
    starts = F.slice(ws, F.lit(1), F.greatest(F.size(ws) - (WINDOW - 1), F.lit(0)))
    hashes = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, WINDOW)]))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = let(ordered, lambda s: F.transform(s, lambda x, i: F.when(
            (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), x["i"])))
        return let(F.sort_array(F.array_compact(again)), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole ``text``, all 0 for null: its words and
    their characters, symbols, capitals, punctuation marks, lines with a word,
    those equal to an earlier line, and words in repeated windows."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    long = lambda value, name: value.cast("long").alias(name)
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return let(F.struct(words(text).alias("words"), lines.alias("lines")), lambda t: F.struct(
        long(F.size(t["words"]), "n_words"),
        long(F.length(F.array_join(t["words"], "")), "word_chars"),
        long(count(SYMBOLS), "n_symbols"),
        long(count(CAPITALS), "n_capitals"),
        long(count(PUNCTUATION), "n_punctuation"),
        long(F.size(t["lines"]), "n_lines"),
        long(F.size(t["lines"]) - F.size(F.array_distinct(t["lines"])), "n_dup_lines"),
        long(_repeated_words(t["words"]), "n_repeat_words")))


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])


def votes(m: Column) -> Column:
    """The votes of ``RULES`` on a text's measures, in that order."""
    share = lambda part, whole: F.try_divide(m[part], m[whole])
    values = {
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_share": share("n_repeat_words", "n_words"),
        "repeated_lines_share": F.when(m["n_lines"] > 1, share("n_dup_lines", "n_lines")),
        "capitals_share": share("n_capitals", "word_chars"),
        "punctuation_share": share("n_punctuation", "word_chars"),
        "distance_from_usual_word": F.abs(share("word_chars", "n_words") - 5),
    }
    return F.array(*[F.when(values[rule] <= clean, 1).when(values[rule] >= junk, -1).otherwise(0)
                     for rule, (clean, junk) in RULES.items()])


def estimate_weights(counts: dict[tuple[int, ...], int]) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation over the number of texts for each combination of votes.

    Returns the log odds of a text being clean before any vote, and for each
    rule what a vote for clean and a vote for junk add to them.  It starts from
    a filter that all rules must pass and then learns whose votes to trust.  A
    vote never counts against its own side, which keeps "clean" and "junk"
    from changing places.
    """
    n_rules, total = len(next(iter(counts), ())), sum(counts.values())
    clean = {v: 0.1 if -1 in v else 0.9 for v in counts}
    prior, weights = 0.0, [(0.0, 0.0)] * n_rules
    for _ in range(STEPS):
        share = (1 + sum(n * clean[v] for v, n in counts.items())) / (2 + total)
        prior, before, weights = log(share / (1 - share)), weights, []
        for k in range(n_rules):
            right, wrong = [0.5, 0.5], [0.5, 0.5]  # votes for clean and for junk, among clean and among junk texts
            for v, n in counts.items():
                if v[k]:
                    right[v[k] < 0] += n * clean[v]
                    wrong[v[k] < 0] += n * (1 - clean[v])
            ratio = [log(right[side] / sum(right) / (wrong[side] / sum(wrong))) for side in (0, 1)]
            weights.append((max(0.0, ratio[0]), min(0.0, ratio[1])))
        clean = {v: 1 / (1 + exp(-_log_odds(v, prior, weights))) for v in counts}
        if all(abs(a - b) < 1e-9 for x, y in zip(before, weights, strict=True) for a, b in zip(x, y, strict=True)):
            break
    return prior, weights


def _log_odds(v: tuple[int, ...], prior: float, weights: list[tuple[float, float]]) -> float:
    return max(-700.0, prior + sum(w[0] if vote == 1 else w[1] if vote == -1 else 0 for vote, w in zip(v, weights, strict=True)))


def _with_verdict(measured: DataFrame, measures: str, name: str) -> DataFrame:
    """``measured`` with the struct ``name``: base_failed, quality (probability
    of being clean) and kept."""
    m = F.col(measures)
    judged = measured.where(m["n_words"] >= LEAST_WORDS).groupBy(votes(m).alias("votes")).count()
    prior, weights = estimate_weights({tuple(r["votes"]): r["count"] for r in judged.collect()})
    odds = F.lit(prior)
    for k, (clean, junk) in enumerate(weights):
        odds += F.when(F.get(F.col(name), F.lit(k)) == 1, clean).when(F.get(F.col(name), F.lit(k)) == -1, junk).otherwise(0.0)
    quality = 1 / (1 + F.exp(-odds))
    return (measured.withColumn(name, votes(m))
            .withColumn(name, F.struct(base_failed(m).alias("base_failed"), quality.alias("quality"),
                                       (~base_failed(m) & (quality >= 0.5)).alias("kept"))))


def keep_clean(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they were.

    Null and empty texts have too few words and go.  Repeated rows share one
    verdict.  An empty table stays empty.
    """
    measured = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                           text_measures(docs[text]).alias("measures"))
    judged = _with_verdict(measured, "measures", "verdict")
    return judged.where("verdict.kept").select("row.*")


def judge_quality(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row for each row of ``docs``: doc_id, the measures of its text,
    base_failed, quality and kept."""
    measured = stored(docs.select(docs[doc_id].alias("doc_id"), text_measures(docs[text]).alias("measures")))
    return _with_verdict(measured, "measures", "verdict").select("doc_id", "measures.*", "verdict.*")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge_quality(read(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
