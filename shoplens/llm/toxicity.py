"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts, one of ordinary and
one of toxic language.  Text that needs fewer bytes with the toxic dictionary
looks toxic.  Toxic texts consist of ordinary words for the most part, so both
dictionaries hold the same ordinary language and the toxic one also holds what
sets toxic texts apart.  Each window of a text is compressed with both; the
bytes saved per window are calibrated on texts the dictionaries have not seen.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import sqrt

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.learning import Calibration, average_labels, fold, labelled, with_scores
from shoplens.llm.tables import read, stored

#: Rows of the fold HELD_OUT are never learned from; CALIBRATED sets the
#: threshold and the others make the dictionaries.
FOLDS, HELD_OUT, CALIBRATED = 5, 0, 4
#: The dictionaries are made from at most so many labelled texts of each kind.
TOXIC_TEXTS, ORDINARY_TEXTS = 2000, 4000
#: Words in a window, compression level, and bytes of ordinary language.
WINDOW, LEVEL, ORDINARY_BYTES = 16, 6, 48 * 1024
#: The ordinary dictionary is made from one in so many windows of its texts; every
#: window of every text is scored.
SAMPLED_WINDOWS = 8
#: Telling starts of words have at least so many letters and deviate by so
#: many standard deviations from an equal spread over both kinds of text.
LEAST_LETTERS, LEAST_DEVIATION = 3, 5.5
#: Bytes of telling starts in the toxic dictionary.
TELLING_BYTES = 48 * 1024


def aligned(text: bytes) -> bytes:
    """``text``, which starts with a blank, with each letter shifted by its place in
    its word.  So the starts of words are only found again at starts of words, and
    not where others hold the same syllables further on."""
    letters, place = np.frombuffer(text, np.uint8), np.arange(len(text))
    blank = letters == ord(" ")
    start = np.maximum.accumulate(np.where(blank, place, 0))
    return np.where(blank, letters, letters + 37 * (place - start)).astype(np.uint8).tobytes()


def windows(text: str | None) -> list[bytes]:
    """The whole text in lower case, aligned and cut into windows of ``WINDOW`` words."""
    words = (text or "").lower().encode().split()
    parts = [b" " + b" ".join(words[k:k + WINDOW]) for k in range(0, len(words), WINDOW)]
    whole, ends = aligned(b"".join(parts)), list(accumulate(map(len, parts)))
    return [whole[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _one_of_copies(texts: list[set[str]]) -> list[set[str]]:
    """Word sets without near copies, which would pass for telling words: texts
    with the same smallest hash of a long word count as copies."""
    key = lambda words: min((zlib.crc32(w.encode()) for w in words if len(w) >= 8), default=None)
    return list({key(words): words for words in texts}.values())


def telling_starts(toxic: list[set[str]], ordinary: list[set[str]]) -> list[str]:
    """Starts of words found in far more toxic than ordinary texts, the most
    telling last.  Each is followed letter by letter to where it branches or ends,
    and what continues it from there adds nothing.  The most telling stay if all take more than ``TELLING_BYTES``."""
    toxic, ordinary = _one_of_copies(toxic), _one_of_copies(ordinary)
    if not toxic or not ordinary:
        return []
    count = lambda texts: Counter(s for words in texts for s in {w[:k] for w in words for k in range(LEAST_LETTERS, len(w) + 1)})
    here, there = count(toxic), count(ordinary)
    telling = {}
    for start, n in here.items():
        share = (n + there[start]) / (len(toxic) + len(ordinary))
        apart = n / len(toxic) - there[start] / len(ordinary)
        if n > 2 and share < 1 and (z := apart / sqrt(share * (1 - share) * (1 / len(toxic) + 1 / len(ordinary)))) >= LEAST_DEVIATION:
            telling[start] = z
    longer: dict[str, list[str]] = {}
    for start in telling:
        longer.setdefault(start[:-1], []).append(start)
    chosen: set[str] = set()
    for start in sorted(telling, key=len):
        if not any(start[:k] in chosen or start[:k] in telling for k in range(LEAST_LETTERS, len(start))):
            while len(longer.get(start, [])) == 1:
                start = longer[start][0]
            chosen.add(start)
    ranked = sorted(chosen, key=lambda s: (-telling[s], s))
    sizes = accumulate(len(s.encode()) + 1 for s in ranked)
    return [s for s, size in zip(ranked, sizes, strict=True) if size <= TELLING_BYTES][::-1]


def _ordinary_language(samples: list[bytes]) -> bytes:
    """A dictionary trained on ``samples``, or the samples themselves where they
    are too few to train one."""
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-ORDINARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if dictionary else None
    return zstandard.ZstdCompressor(dict_data=content, compression_params=zstandard.ZstdCompressionParameters(
        compression_level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False))


def _dictionaries(docs: DataFrame, known: DataFrame) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary, from a bounded sample of ``known`` (doc_id, label)."""
    pick = lambda side, most: known.where(side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = pick(F.col("label") >= 0.5, TOXIC_TEXTS).unionByName(pick(F.col("label") < 0.5, ORDINARY_TEXTS))

    def samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["label"] >= 0.5,
                                "words": [" ".join(sorted(set((t or "").lower().split()))) for t in batch["text"]],
                                "windows": [windows(t)[::SAMPLED_WINDOWS] for t in batch["text"]]})

    # At most TOXIC_TEXTS + ORDINARY_TEXTS ids, so they fit into every task.
    found = (docs.join(F.broadcast(chosen), "doc_id").select("label", "text")
             .mapInPandas(samples, "toxic boolean, words string, windows array<binary>").collect())
    found.sort(key=lambda r: (r["toxic"], r["words"]))
    words = lambda side: [set(r["words"].split()) for r in found if r["toxic"] == side]
    starts = telling_starts(words(True), words(False))
    marks = [aligned(b" " + start.encode()) for start in starts]
    # Ordinary texts hold telling starts now and then; known to both dictionaries, they would tell nothing.
    ordinary = _ordinary_language([w for r in found if not r["toxic"] for w in map(bytes, r["windows"]) if not any(m in w for m in marks)])
    return ordinary, aligned(" ".join(["", *starts]).encode()) + ordinary


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.5) for each row of ``docs``.

    ``labels`` has doc_id and toxic (0 or 1; null: unknown).  Null and empty
    texts have no window and so save nothing.  Without any label all scores are
    0.5.  Repeated rows get equal scores.
    """
    docs = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    part = fold(F.col("doc_id"), FOLDS)
    known = average_labels(labels, "toxic")
    ordinary, toxic = _dictionaries(docs, known.where(~part.isin(HELD_OUT, CALIBRATED)))

    def saved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain, other = _compressor(ordinary), _compressor(toxic)
        for batch in batches:
            value = []
            for t in batch["text"]:
                each = [len(plain.compress(w)) - len(other.compress(w)) for w in windows(t)]
                value.append(float(np.mean(each)) if each else 0.0)
            yield batch[["doc_id"]].assign(value=value)

    kind = docs.schema["doc_id"].dataType.simpleString()
    values = stored(docs.mapInPandas(saved, f"doc_id {kind}, value double"))
    return with_scores(values, Calibration(labelled(values.where(part == CALIBRATED), labels, "toxic")), part == HELD_OUT)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read(spark, base, "documents"), read(spark, base, "labels"))
