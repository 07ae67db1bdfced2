"""Spelling variants against a comparison of all pairs of made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm import spelling

WORD = "doc_id long, word string, key string, n int"


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(counts):
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts():
    """Words over few letters, so that many are near each other and many grams are frequent."""
    draw, found = random.Random(11), {}
    for _ in range(400):
        word = "".join(draw.choice("abé") for _ in range(draw.randrange(7, 11)))
        found[word] = draw.choice([2, 2, 3, 25, 300])
    return found


@pytest.mark.parametrize("share", [0.0, 0.05, 1.0])
def test_groups_equal_a_comparison_of_all_pairs(spark, counts, share, monkeypatch):
    monkeypatch.setattr(spelling, "near_words", lambda c, near=spelling.near_words: near(c, share))
    words = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int").select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    assert {tuple(r) for r in spelling.variant_groups(words).collect()} == plain(counts)


def test_odd_rows(spark):
    words = spark.createDataFrame([(1, None, None, None), (1, "", "k", 1), (2, "short", "k", 1), (2, "short", "k", 1), (3, "onlyonce", None, 1),
                                   (4, "repeated", None, 1), (4, "repeated", None, 1), (5, "x" * 50_000, "k", 2), (6, "x" * 50_000, "k", 2)], WORD)
    assert {(r["word"][:9], r["n"], r["n_near"], r["form"]) for r in spelling.variant_groups(words).collect()} == {("repeated", 2, 0, None), ("x" * 9, 2, 0, None)}
    assert spelling.variant_groups(words.limit(0)).count() == 0
    with pytest.raises(ValueError, match="short"):
        spelling.variant_groups(words, shortest=4)


def test_letter_runs(spark):
    text = spark.createDataFrame([("Ab1 ÉCOLE's", ), (None,)], "text string")
    assert [r[0] for r in text.select(spelling.letter_runs(F.col("text"))).collect()] == [["ab", "École", "s"], []]
