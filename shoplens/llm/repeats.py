"""Removing passages that an earlier text already has.

A passage repeats if it is at least ``WINDOW`` words long and starts earlier
too, in the same or another document.  In a suffix tree over the words, such
passages are the paths to inner nodes of that depth.  The tree is never built
as a whole: suffixes are told apart by prefixes of two lengths, and only those
whose prefix occurs elsewhere go on.

1. Documents are dealt into consecutive ranges of ids, each small enough for
   the memory of a task.  Repeats inside a range are found there.
2. Across ranges, short prefixes come first.  Of the short word sequences in a
   window the one with the smallest hash stands for the window, wherever it is
   found, so few of them are compared and equal windows are never missed.
3. Windows whose short prefix occurs in several ranges are compared by all
   their words.  The first range that has one keeps it.

Ranges send each sequence once, however often they hold it, so a passage that
sits in a third of all documents is no more work than any other.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read

#: Words in a window and in the short sequences that stand for it.
WINDOW, SHORT = 20, 8
#: Bytes of text in a range of documents, on average.
RANGE_BYTES = 16 << 20
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)


def sequence_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` codes."""
    n = max(0, len(codes) - length + 1)
    found = np.zeros(n, np.uint64)
    for k in range(length if n else 0):
        found = found * FACTOR + codes[k:k + n]
    return (found ^ found >> np.uint64(33)) * MIX


def running_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each run of ``length`` values, by doubling the run."""
    n, width = max(0, len(values) - length + 1), 1
    while 2 * width <= length:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:n], values[length - width:length - width + n])


class Range:
    """The windows of the documents in one range, in order."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows.sort_values(["doc_id", "text"], kind="stable", ignore_index=True)
        codes = [np.fromiter(map(xxhash.xxh3_64_intdigest, (t or "").encode().split()), np.uint64) for t in self.rows["text"]]
        self.sizes = np.array([len(c) for c in codes], dtype=np.int64)
        codes = np.concatenate([*codes, np.zeros(0, np.uint64)])
        ends = np.repeat(np.cumsum(self.sizes), self.sizes)
        #: Where in the words of the range a window starts that doesn't leave its document.
        self.starts = np.flatnonzero(np.arange(len(codes)) + WINDOW <= ends)
        self.codes = codes

    def windows(self) -> np.ndarray:
        return sequence_hashes(self.codes, WINDOW)[self.starts]

    def short(self) -> np.ndarray:
        """For each window, the short sequence that stands for it."""
        return running_minimum(sequence_hashes(self.codes, SHORT), WINDOW - SHORT + 1)[self.starts]


def _one_of(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _dealt(part: int, hashes: np.ndarray, parts: int) -> pd.DataFrame:
    """Distinct ``hashes`` of a range, in one row for each of ``parts`` groups."""
    hashes = np.unique(hashes)
    group = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(parts + 1))
    rows = [(part, g, hashes[order[a:b]].view(np.int64)) for g, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    return pd.DataFrame(rows, columns=["part", "group", "hashes"])


def _seen_elsewhere(dealt: DataFrame, only_earlier: bool) -> DataFrame:
    """(part, hashes): the hashes of each range that another range has too, or
    with ``only_earlier`` an earlier one."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        hashes = np.concatenate(rows["hashes"].to_list())
        part = np.repeat(rows["part"].to_numpy(), rows["hashes"].map(len))
        order = np.argsort(hashes, kind="stable")
        hashes, part = hashes[order], part[order]
        again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
        if not only_earlier:
            again[:-1] |= again[1:].copy()
        hashes, part = hashes[again], part[again]
        order = np.argsort(part, kind="stable")
        parts, cuts = np.unique(part[order], return_index=True)
        lists = np.split(hashes[order], cuts[1:]) if len(parts) else []
        return pd.DataFrame({"part": parts, "hashes": pd.Series(lists, dtype=object)})

    return dealt.groupBy("group").applyInPandas(compare, "part int, hashes array<long>")


def _each_range(docs: DataFrame, marks: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work`` on the documents of each range and the sorted hashes marked for it."""

    def both(rows: pd.DataFrame, marked: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([*marked["hashes"], np.zeros(0, np.int64)]).astype(np.int64).view(np.uint64)
        return work(rows, np.sort(hashes))

    return docs.groupBy("part").cogroup(marks.groupBy("part")).applyInPandas(both, schema)


def in_ranges(docs: DataFrame, text: str, doc_id: str) -> tuple[DataFrame, int]:
    """(part, doc_id, text) with documents dealt by id, and the number of parts.
    Rows without id come last."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(3 * docs.sparkSession.sparkContext.defaultParallelism, -(-size // RANGE_BYTES))
    docs = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"), docs[doc_id].cast("double").alias("place"))
    cuts = sorted(set(docs.approxQuantile("place", [k / parts for k in range(1, parts)], 0.1 / parts))) or [0.0]
    ranges = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="place", outputCol="at", handleInvalid="keep")
    return ranges.transform(docs).select(F.col("at").cast("int").alias("part"), "doc_id", "text"), parts


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep_text: bool = True) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, kept) for each row of ``docs``.

    ``kept`` is what is left of the text, its words joined by one space, and
    null without ``keep_text``; ``kept_sha256`` is the hash of its UTF-8 bytes.
    ``doc_id`` is a number; smaller ids come first and null last.  Rows with
    the same id follow each other in the order of their texts.  Texts without
    words, null ones too, keep the empty text.
    """
    ranged, parts = in_ranges(docs, text, doc_id)
    dealt = "part int, group long, hashes array<long>"

    def short(rows: pd.DataFrame) -> pd.DataFrame:
        return _dealt(rows["part"].iloc[0], Range(rows).short(), parts)

    def candidates(rows: pd.DataFrame, marked: np.ndarray) -> pd.DataFrame:
        if not len(rows) or not len(marked):
            return pd.DataFrame(columns=["part", "group", "hashes"])
        own = Range(rows)
        return _dealt(rows["part"].iloc[0], own.windows()[_one_of(own.short(), marked)], parts)

    def cut(rows: pd.DataFrame, marked: np.ndarray) -> pd.DataFrame:
        own = Range(rows)
        windows = own.windows()
        repeated = np.ones(len(windows), bool)
        repeated[np.unique(windows, return_index=True)[1]] = False
        repeated |= _one_of(windows, marked)
        # Each repeated window covers its words: +1 where it starts, -1 after its end.
        change = np.zeros(len(own.codes) + 1, np.int64)
        np.add.at(change, own.starts[repeated], 1)
        np.add.at(change, own.starts[repeated] + WINDOW, -1)
        gone, out, at = np.cumsum(change)[:-1] > 0, [], 0
        for whole, size in zip(own.rows["text"], own.sizes, strict=True):
            words, here = (whole or "").encode().split(), gone[at:at + size]
            kept = b" ".join([words[k] for k in np.flatnonzero(~here)] if here.any() else words)
            out.append((size, int(here.sum()), sha256(kept).hexdigest(), kept.decode() if keep_text else None))
            at += size
        return pd.concat([own.rows[["doc_id"]], pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256", "kept"])], axis=1)

    several = _seen_elsewhere(ranged.groupBy("part").applyInPandas(short, dealt), only_earlier=False)
    earlier = _seen_elsewhere(_each_range(ranged, several, candidates, dealt), only_earlier=True)
    kind = docs.schema[doc_id].dataType.simpleString()
    return _each_range(ranged, earlier, cut, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, kept string")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Word counts and the hash of what is left of every document."""
    return remove_repeats(read(spark, base, "documents"), keep_text=False).drop("kept")
