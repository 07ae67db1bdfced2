"""Spelling variants: words one typing mistake apart, found by variable-length grams.

Words are indexed by grams: pieces that begin at every place of the word and are
as short as they can be while still telling.  A gram so frequent that its list of
words would be long is left out of the dictionary in favour of its longer
continuations.  Whether a gram is kept depends on its own letters alone, so a
mistake can only affect the grams that contain its place.  For every place of a
word at which a mistake may lie, the lists of all grams that it can't affect are
merged: words are candidates if they share these grams at these places.  The
candidates are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
#: Letters of the shortest and longest gram; a word has one more sign at each end.
GRAM_LENGTHS = (2, 5)
#: A gram found in more than this share of all words is too frequent for the dictionary.
FREQUENT_SHARE = 0.01
SHORTEST_WORD = 7
LEAST_COUNT = 2
#: How many times more frequent the form is than its variant.
FORM_RATIO = 10
START, END = "\x02", "\x03"
#: Odd numbers that keep the parts of a key apart.
PLACE_FACTOR, SIZE_FACTOR, TAIL_FACTOR = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9
MASK = (1 << 64) - 1


def letter_runs(text: Column) -> Column:
    """The maximal runs of letters in ``text``, with A-Z in lower case; none for null."""
    upper = "".join(map(chr, range(65, 91)))
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), F.lit(f"[{LETTERS}]+"), F.lit(0))


def word_counts(words: DataFrame, shortest: int = SHORTEST_WORD, least: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words in ``words.word`` (one row each time a word is used)
    with enough letters and uses.  Nulls don't count."""
    return (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))


def frequent_grams(counts: DataFrame, share: float = FREQUENT_SHARE) -> set[str]:
    """The grams that too many words contain.

    A word of average length has about ten grams of each length, so there are
    at most some ``30 / share`` frequent ones, however many words there are.
    """
    shortest, longest = GRAM_LENGTHS
    framed = F.concat(F.lit(START), "word", F.lit(END))

    def pieces(size: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(framed) - size + 1), lambda at: framed.substr(at, F.lit(size)))

    every = F.flatten(F.array(*[pieces(size) for size in range(shortest, longest)]))
    grams = counts.select(F.explode(F.array_distinct(every)).alias("gram")).groupBy("gram").agg(F.count("*").alias("words"))
    limit = max(1.0, share * counts.count())
    return {r["gram"] for r in grams.where(F.col("words") > limit).select("gram").collect()}


def gram_ends(word: str, frequent: set[str]) -> list[int]:
    """For each place of the framed ``word`` at which a gram begins, where it ends."""
    shortest, longest = GRAM_LENGTHS
    ends = []
    for start in range(len(word) - shortest + 1):
        end = start + shortest
        while end < len(word) and end - start < longest and word[start:end] in frequent:
            end += 1
        ends.append(end)
    return ends


def _running_digests(word: str) -> list[int]:
    """A digest of each beginning of ``word``, the empty one first."""
    digest = xxhash.xxh3_64()
    found = [digest.intdigest()]
    for letter in word:
        digest.update(letter)
        found.append(digest.intdigest())
    return found


def merge_keys(word: str, frequent: set[str]) -> tuple[list[int], list[int]]:
    """(keys if a letter is struck, keys if one is missing) for every place of ``word``.

    A key stands for the grams that the mistake can't affect.  Those before it
    spell the word up to the last of their ends, those behind it the rest.
    """
    word = START + word + END
    reach = [0] * (len(word) + 1)
    for end in gram_ends(word, frequent):
        reach[end] = end
    heads, tails = _running_digests(word), _running_digests(word[::-1])[::-1]
    before = [heads[end] + place * PLACE_FACTOR for place, end in enumerate(accumulate(reach, max))]

    def keys(places: range, skipped: int) -> list[int]:
        size = (len(word) - skipped) * SIZE_FACTOR
        return [((before[at] + size + tails[at + skipped] * TAIL_FACTOR) & MASK) - (1 << 63) for at in places]

    return keys(range(1, len(word) - 1), 1), keys(range(1, len(word)), 0)


def near_words(counts: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """(word, n, near, near_n): every word of ``counts`` beside each other one that
    differs by exactly one inserted, deleted or replaced letter."""
    frequent = frequent_grams(counts, frequent_share)
    # Index entries carry a number instead of the word, so that very long words stay cheap.
    named = stored(counts.select("word", "n", F.monotonically_increasing_id().alias("id")))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [merge_keys(word, frequent) for word in batch.pop("word")]
            yield batch.assign(struck=[pair[0] for pair in both], missing=[pair[1] for pair in both])

    found = named.select("word", "id").mapInPandas(keys, "id long, struck array<long>, missing array<long>")
    index = stored(found.select("id", F.explode(F.array(F.struct(F.col("struck").alias("keys"), F.lit(True).alias("struck")),
                                                        F.struct(F.col("missing").alias("keys"), F.lit(False).alias("struck")))).alias("entry"))
                   .select("id", F.explode("entry.keys").alias("key"), "entry.struck"))
    one, other = index.where("struck").select("key", F.col("id").alias("a")), index.select("key", F.col("id").alias("b"), "struck")
    # Two struck letters make a replaced one; a struck and a missing one a letter too many.
    candidates = one.join(other, "key").where("not struck or a < b").select("a", "b").distinct()
    words = [named.select(*[F.col(c).alias(f"{c}_{side}") for c in named.columns]) for side in "ab"]
    pairs = (candidates.join(words[0], F.col("a") == F.col("id_a")).join(words[1], F.col("b") == F.col("id_b"))
             .where(F.levenshtein("word_a", "word_b", 1) == 1))
    directions = [F.struct(F.col(f"word_{x}").alias("word"), F.col(f"n_{x}").alias("n"), F.col(f"word_{y}").alias("near"), F.col(f"n_{y}").alias("near_n"))
                  for x, y in ("ab", "ba")]
    return pairs.select(F.explode(F.array(*directions)).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last form that each word leads to.

    Every step leads to a word many times as frequent, so the chains are
    short; each round doubles the steps taken.
    """
    forms = forms.withColumnRenamed("form", "root")
    while True:
        further = stored(forms.join(forms.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
                         .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        forms = further.select("word", "root")
        if not further.where("moved").head(1):
            return forms


def variant_groups(words: DataFrame, shortest: int = SHORTEST_WORD, least: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in ``words.word``, one row each time it is used.

    ``form`` is the most frequent near word, if it is at least ``ratio`` times as
    frequent as the word itself (of equally frequent ones the first in the
    order of code points), and ``root`` the last form that the word leads to,
    or the word itself.  Nulls and words with too few letters or uses have no
    row; further columns are ignored; an empty table gives an empty result.
    """
    if shortest + 2 < sum(GRAM_LENGTHS):
        raise ValueError("words this short may share no gram with their variants")
    counts = stored(word_counts(words.select("word"), shortest, least))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near"))).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.minus_n")
    found = stored(counts.join(near, "word", "left").withColumn("has_form", F.coalesce(form_n >= ratio * F.col("n"), F.lit(False)))
                   .select("word", F.when(F.col("has_form"), F.col("best.near")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(F.col("has_form"), form_n).alias("form_n")))
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
