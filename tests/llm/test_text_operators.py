"""The text operators against plain recomputations, on small rows made up here."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import bpe, line_templates, mixing, nearest, pseudonyms, quality_classifier, quality_rules, repeats, simhash, toxicity

VOCABULARY = bpe.default_vocabulary()


def texts(docs):
    return [r["text"] for r in docs.select("text").collect()]


def split(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


# --- tokens

@pytest.fixture(scope="module")
def codec():
    with open(VOCABULARY, encoding="utf-8") as file:
        return bpe.Codec(file.read())


def test_tokens_equal_those_of_the_tokenizers_library(odd_docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(VOCABULARY)
    for r in bpe.tokenized(odd_docs.withColumn("doc_id", F.col("text")), VOCABULARY).collect():
        ids = library.encode(r["doc_id"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["tokens"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert r["decoded_sha256"] == hashlib.sha256(r["decoded"].encode()).hexdigest()
        assert r["ids_sha256"] == hashlib.sha256(r["tokens"]).hexdigest()


def test_long_words_need_only_the_lookahead(codec):
    """Words many times longer than a step give the tokens of the whole word."""
    from tokenizers import Tokenizer
    library, draw = Tokenizer.from_file(VOCABULARY), random.Random(3)
    for letters in ("ab", "etaoinshrdlu", "th", "éaü", "!?."):
        word = "".join(draw.choice(letters) for _ in range(5 * bpe.STEP))
        assert [t for part in codec.encode(word) for t in part] == library.encode(word, add_special_tokens=False).ids


# --- quality rules

def measures(text):
    words, lines = split(text), [line for line in (text or "").split("\n") if split(line)]
    seen, inside = {}, set()
    for k in range(len(words) - 4):
        seen.setdefault(tuple(words[k:k + 5]), []).append(k)
    for starts in seen.values():
        if len(starts) > 1:
            inside |= {k + j for k in starts for j in range(5)}
    return len(words), sum(map(len, words)), sum(map("".join(words).count, "#*$%&|<>")), len(lines) - len(set(lines)), len(inside)


def test_quality_measures(spark, odd_docs):
    more = spark.createDataFrame([("a b c d e f a b c d e g",), ("x y\nx y\n\n \nx y\nz",), ("a a a a a a a",), ("#1 | <b>&é",)], "text string")
    rows = odd_docs.select("text").unionByName(more)
    for r in quality_rules.judge_quality(rows.withColumn("doc_id", F.col("text"))).collect():
        expected = measures(r["doc_id"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r["base_failed"] and r["kept"])


def test_votes_are_weighed_by_how_far_they_can_be_trusted():
    """Two rules that agree outvote one that contradicts them at random."""
    draw, counts = random.Random(1), {}
    for k in range(4000):
        junk = k % 5 == 0
        honest = lambda right: -1 if (draw.random() < right) == junk else 1
        vote = (honest(0.97), honest(0.97), honest(0.95), draw.choice((1, -1)))
        counts[vote] = counts.get(vote, 0) + 1
    prior, weights = quality_rules.estimate_weights(counts)
    assert weights[0][1] < -1 < weights[3][1] and weights[0][0] > weights[3][0] >= 0
    odds = lambda v: quality_rules._log_odds(v, prior, weights)
    assert odds((1, 1, 1, -1)) > 0 > odds((-1, -1, -1, 1))


def test_clean_rows_stay_as_they_are(spark, odd_docs, no_docs):
    junk = [(k, " | ".join(f"w{j * k % 37}" for j in range(60)), None, None, None, None, None) for k in range(20, 30)]
    rows = odd_docs.unionByName(spark.createDataFrame(junk, odd_docs.schema))
    kept = quality_rules.keep_clean(rows)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, None} and kept.where("doc_id = 1").count() == 2
    assert quality_rules.keep_clean(no_docs).count() == 0 == quality_rules.judge_quality(no_docs).count()


# --- learned scores

def test_quality_score_on_held_out_texts(spark, no_docs):
    draw = random.Random(5)
    prose = lambda: " ".join(draw.choice(["the", "river", "runs", "low,", "and", "people", "wait."]) + draw.choice("abcdef") for _ in range(40))
    rows = [(k, prose() if k % 3 else prose().replace(" ", " *** ")) for k in range(300)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)] + [(5, None), (6, 0), (6, 0)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in quality_classifier.score_quality(docs, labels).collect()}
    assert len(found) == 302 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values())
    held = [k for k in range(300) if zlib.crc32(str(k).encode()) % 3 == 1]
    assert {k for k, r in found.items() if r["held_out"] and k < 300} == set(held)
    assert np.mean([found[k]["predicted"] == (k % 3 > 0) for k in held]) > 0.95
    assert quality_classifier.score_quality(no_docs, labels).count() == 0
    assert {r["score"] for r in quality_classifier.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_toxicity_score_on_held_out_texts(spark, no_docs):
    """The marker words are made up and stand for insults."""
    draw = random.Random(6)
    syllables = ["ra", "ne", "lo", "mi", "tu", "ske", "dor", "win"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(2, 5)))
    rows = []
    for k in range(500):
        words = [word() for _ in range(60)]
        if k % 4 == 0:
            words[::15] = [draw.choice(["grumpfel", "blaxted", "zorkhead"]) for _ in words[::15]]
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(500)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    held = [k for k in range(500) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert {k for k, r in found.items() if r["held_out"] and k < 500} == set(held)
    assert np.mean([found[k]["predicted"] == (k % 4 == 0) for k in held]) > 0.95
    assert found[900]["predicted"] == found[901]["predicted"] == 0
    assert toxicity.score_toxicity(no_docs, labels).count() == 0
    assert {r["score"] for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.5}


def test_all_telling_starts_stay():
    """Made-up words that stand for insults; they begin with the same letters as an ordinary word."""
    toxic = [{f"grumpf{a}", f"grudok{b}", f"ordinary{a}{b}{k}"} for k in range(9) for a in "abc" for b in "xyz"]
    ordinary = [{f"grund{a}", f"ordinary{a}{b}{k}"} for k in range(10, 19) for a in "abc" for b in "xyz"]
    assert set(toxicity.telling_starts(toxic, ordinary)) == {"grumpf", "grudok"}


# --- repeated passages

def without_repeats(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0], r[1] or "")):
        words = split(text)
        gone = set()
        for k in range(len(words) - repeats.WINDOW + 1):
            window = tuple(words[k:k + repeats.WINDOW])
            if window in seen:
                gone |= set(range(k, k + repeats.WINDOW))
            seen.add(window)
        out.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def test_repeated_passages(spark, odd_docs, no_docs):
    draw = random.Random(7)
    pool = [f"w{k}" for k in range(300)]
    passages = [[draw.choice(pool) for _ in range(n)] for n in (19, 20, 21, 45, 200)]
    rows = []
    for k in range(120):
        words = [draw.choice(pool) for _ in range(draw.choice((0, 5, 60)))]
        for _ in range(draw.randint(0, 3)):
            words += draw.choice(passages) + [draw.choice(pool)] * draw.choice((0, 1, 30))
        rows.append((k, draw.choice((" ", "\n", "\t ")).join(words)))
    rows += [(r["doc_id"], r["text"]) for r in odd_docs.select((F.col("doc_id") + 500).alias("doc_id"), "text").collect()]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = [(r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in found]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(without_repeats(rows), key=order)
    assert all(r["kept_sha256"] == hashlib.sha256(r["kept"].encode()).hexdigest() for r in found)
    assert repeats.remove_repeats(no_docs).count() == 0


# --- recurring lines

def test_recurring_lines(spark, odd_docs, no_docs):
    rows = [(k, f"{'x' * k}own text is here\nPrinted {k} times on 2020-01-{k + 10} for you\n\nAll rights reserved.") for k in range(12)]
    rows += [(50, "All rights reserved."), (51, "Printed once"), (None, "All rights reserved.")]
    found = {r["row"]["doc_id"]: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0]["text"] == rows[0][1] and found[0]["n_dropped"] == 0 and found[0]["n_lines"] == 3
    assert all(found[k]["text"] == rows[k][1].split("\n")[0] + "\n" and found[k]["n_dropped"] == 2 for k in range(1, 12))
    assert found[50]["text"] == "" and found[51]["text"] == "Printed once" and found[None]["n_dropped"] == 0
    same = line_templates.without_recurring_lines(odd_docs)
    assert same.columns == odd_docs.columns and sorted(map(repr, same.collect())) == sorted(map(repr, odd_docs.collect()))
    assert line_templates.without_recurring_lines(no_docs).count() == 0


def lines_left(spark, columns):
    """What is left of each document when the k-th one holds the k-th line of every column."""
    docs = spark.createDataFrame([(k, "\n".join(lines)) for k, lines in enumerate(zip(*columns, strict=True))], "doc_id long, text string")
    return [r["text"].split("\n") for r in line_templates.drop_recurring_lines(docs).orderBy("row.doc_id").collect()]


def test_different_lines_are_no_template(spark):
    """Table rows, addresses, code and short sentences, all made up."""
    names = "ash birch cedar elm fir hazel larch maple oak pine rowan willow".split()
    own = [[f"{k},{k * k},{name}" for k, name in enumerate(names)], [f"https://example.org/{k}" for k in range(12)],
           [f"x={k};" for k in range(12)], ["1 2 3"] * 12, [f"And {name}." for name in names], [f"I like {name}" for name in names]]
    assert lines_left(spark, own) == [list(lines) for lines in zip(*own, strict=True)]
    notices = [[f"{name} wrote this page for the readers of our paper" for name in names],
               [f"This page was written for our readers by {name}" for name in names], ["https://example.org/terms2"] * 12]
    assert lines_left(spark, notices) == [[lines[0] for lines in notices]] + [[""]] * 11


def test_long_lines_recur_from_few_documents_on(spark):
    """Made-up lines: one of two documents, one with a varying name in three, and a short one."""
    same, short = "The same long line stands in two documents.", "Read more"
    varied = "We thank all readers of this page for their letters and hope that they will like the next issue by {} too"
    found = lines_left(spark, [[same, same, "own"], [varied.format(name) for name in ("Ash", "Elm", "Fir")], [short] * 3])
    assert found == [[same, varied.format("Ash"), short], [short], ["own", short]]


# --- pseudonyms

def test_pseudonyms_keep_the_form_and_can_be_reversed(spark, odd_docs, no_docs):
    """All personal data here is made up."""
    text = ("Mail jo.x9@mail.example.com or +1 (348) 555-1234, card 4429 8209 3081 9525, host 27.178.215.227, "
            "born 2024-02-29 or 31.12.1999; password=e33e621ce16422a809, SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00.")
    other = "card 4429820930819525; not valid: 4429820930819526 300.1.1.1 2024-13-45 version 2.0"
    docs = spark.createDataFrame([(1, text), (2, other), (3, None), (4, "")], "doc_id long, text string")
    made = pseudonyms.pseudonymise(docs, b"a key")
    found = {r["doc_id"]: r for r in made.collect()}
    new = found[1]["text"]
    shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]+", "9", s)))
    assert shape(new) == shape(text) and found[1]["n_values"] == 9
    assert not any(v in new for v in ("jo.x9", "555-1234", "9525", "27.178", "02-29", "e33e", "123-45", "3704"))
    card = re.search(r"card ([0-9 ]+),", new)[1].replace(" ", "")
    assert card in found[2]["text"] and pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert found[2]["text"].split(";")[1] == other.split(";")[1] and found[3]["text"] is None and found[4]["text"] == ""
    assert {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(made, b"a key", back=True).collect()} == {1: text, 2: other, 3: None, 4: ""}
    assert sorted(map(repr, texts(pseudonyms.pseudonymise(odd_docs, b"k")))) == sorted(map(repr, texts(odd_docs)))
    assert pseudonyms.pseudonymise(no_docs, b"k").count() == 0


def test_cards_next_to_other_digits():
    """Made-up card numbers with expiry dates, codes and numbers around them."""
    swap, back = pseudonyms.Pseudonyms(b"a key"), pseudonyms.Pseudonyms(b"a key", back=True)
    draw = random.Random(19)
    for k in range(300):
        digits = f"4{draw.randrange(10 ** 14):014d}"
        digits += pseudonyms.luhn_digit(digits)
        card = " ".join(digits[k:k + 4] for k in range(0, 16, 4))
        for text in (f"{card} 12/26", f"{card} 12/2026 {k:03d}", f"{card} {k:03d}", f"{card.replace(' ', '-')}-{k:03d}", f"{digits} 1226 {k:03d}", f"no. {k} {card}"):
            new = swap.text(text)
            assert card not in new and digits not in new and card.replace(" ", "-") not in new and back.text(new) == text
        assert swap.text(f"{card} 12/26") == f"{swap.text(card)} 12/26"


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutations_are_one_to_one(size):
    swap = pseudonyms.Permutation(b"k", "form", size)
    assert sorted(map(swap, range(size))) == list(range(size)) == [swap(swap(k), back=True) for k in range(size)]


# --- near duplicates

def print_of(text):
    import xxhash
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(text)]
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, max_bits):
    root = list(range(len(prints)))
    find = lambda k: k if root[k] == k else find(root[k])
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return [find(k) for k in range(len(prints))]


def test_near_duplicate_groups(spark, odd_docs, no_docs):
    draw = random.Random(9)
    rows = [r["text"] for r in odd_docs.select("text").collect() if len(r["text"] or "") < 1000]
    for _ in range(12):
        words = [f"w{draw.randint(0, 9999)}" for _ in range(150)]
        for _ in range(8):
            rows.append(" ".join(words))
            words[draw.randrange(150)] = "Changed"
    prints = [print_of(t) for t in rows]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = sorted(simhash.near_duplicate_groups(docs).collect())
    assert [r["fp"] % (1 << 64) for r in found] == prints
    assert [r["component_id"] for r in found] == groups_of(prints, simhash.MAX_BITS)
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_links_of_random_fingerprints(spark):
    """Chains of fingerprints whose ends are far apart, so that each link counts."""
    draw, prints = random.Random(11), []
    for _ in range(40):
        value = draw.getrandbits(64)
        for _ in range(10):
            prints.append(value)
            for bit in draw.sample(range(64), draw.choice((3, 4, 5))):
                value ^= 1 << bit
    from shoplens.llm.components import connected_components
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fp long")
    root = {r["node"]: r["root"] for r in connected_components(simhash.near_links(rows, 4)).collect()}
    got = [root.get(p - (1 << 64) if p >> 63 else p, p - (1 << 64) if p >> 63 else p) for p in prints]
    expected = groups_of(prints, 4)
    assert len(set(zip(got, expected))) == len(set(got)) == len(set(expected))


def test_one_of_each_group_stays(odd_docs, no_docs):
    left = simhash.without_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2, 3, 6, 7, 8]
    assert simhash.without_near_duplicates(no_docs).count() == 0


# --- mix of sources

def targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight, free, left, out = {n: 1 + k % 3 for k, n in enumerate(names)}, set(names), sum(sizes.values()), {}
    while free:
        share = left / sum(weight[n] for n in free)
        over = {n for n in free if share * weight[n] > 3 * sizes[n]}
        out |= {n: 3 * sizes[n] if over else share * weight[n] for n in over or free}
        left, free = left - sum(out[n] for n in over), free - (over or free)
    return out


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    draw = random.Random(13)
    rows = [(k, "w " * draw.choice((0, 3, 40, 41, 300)), draw.choice(["a"] * 6 + ["b", "c", "d", None, "é"])) for k in range(900)] + [(1000, "w w", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    sizes, taken = {}, {}
    for r in found:
        assert r["size"] == len(split(rows[r["doc_id"]][1] if r["doc_id"] < 900 else "w w")) and 0 <= r["copies"] <= 3
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
    expected = targets(sizes)
    assert all(r["target"] == pytest.approx(expected[r["source"]]) and r["source_size"] == sizes[r["source"]] for r in found)
    assert all(abs(taken[s] - expected[s]) <= 150 for s in sizes)
    assert sorted(map(repr, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(repr, found))
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in found)
    assert mixing.take_mix(no_docs).count() == 0 == mixing.mix_sources(no_docs).count()
    odd = mixing.take_mix(odd_docs)
    assert odd.columns == odd_docs.columns and odd.where("text is null or trim(text) = ''").count() == 0


# --- exact search

def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(17)
    vectors = [(int(k), (draw.normal(size=6) / 3).tolist()) for k in range(1200)]
    vectors[7] = (7, vectors[3][1])
    vectors += [(1201, None), (1202, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1300, [float("nan")] * 6), (1204, [float("inf")] * 6), (1400, [1.0, 2.0]), (None, [1.0] * 6), (1205, [])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = {k: np.floor(1024 * np.float32(v).astype(float)).astype(int) for k, v in vectors[:1200]}
    expected = []
    for q in range(0, 1200, 100):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:10]
        expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    assert sorted(map(tuple, nearest.top_by_inner_product(table, F.col("vec_id") % 100 == 0).collect())) == expected
    few = nearest.top_by_inner_product(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert len(few) == 3 and nearest.top_by_inner_product(table.limit(0), F.col("vec_id") == 0).count() == 0


# --- all stages

def test_pipeline(spark, odd_docs, tmp_path):
    import corpus_pipeline
    folder = os.path.join(str(tmp_path), "in")
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "n_tokens", "tokens"} <= set(result.columns) and result.count() > 0
    docs = odd_docs.limit(0)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, folder)
        assert docs.count() == 0 and (number == 4 or docs.columns == odd_docs.columns)
