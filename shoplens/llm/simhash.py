"""SimHash near-duplicate groups, with candidates pruned by the pigeonring rule.

Texts get a 64-bit fingerprint whose bits are a majority vote of the hashes
of their word shingles.  Two fingerprints within ``max_bits`` differing bits
are linked, and documents reachable over links form one group.

A fingerprint is cut into ``max_bits + 1`` segments laid on a ring.  If two
fingerprints differ in at most ``max_bits`` bits, then from some segment on,
every chain of consecutive segments stays within its proportional share of
the allowed bits.  The first segment of that chain is therefore equal and the
second differs in at most one bit.  Both conditions go into the join key
(the second segment with one bit masked), the longer chains are checked on
the candidates, and the full Hamming distance comes last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.tables import read, stored

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: For each byte value, its eight bits, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of ``text``; 0 for null and for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Every shingle counts as often as it occurs; a text of fewer words is one
    shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    hashes = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)[:, ::-1]
    ones = np.concatenate([np.bincount(hashes[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fp",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with its fingerprint (as a signed long) in the column ``name``."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(name, prints(text))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the ``max_bits + 1`` segments of the ring."""
    edges = [BITS * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _chain_keys(fp: Column, max_bits: int) -> Column:
    """The join keys of a fingerprint: for every segment and every bit of the
    next one, both segments with that bit cleared."""
    ring, keys = segments(max_bits), []
    for k, (low, width) in enumerate(ring):
        after, span = ring[(k + 1) % len(ring)]
        both = ((1 << width) - 1) << low | ((1 << span) - 1) << after
        keys += [F.struct(F.lit(after + j).alias("bit"), fp.bitwiseAND(F.lit(_signed(both & ~(1 << after + j))).cast("long")).alias("part"))
                 for j in range(span)]
    return F.array(*keys)


def _near(one: np.uint64, others: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """Which ``others`` pass each chain that begins at segment ``start``, the
    last of which is the whole ring and so the Hamming distance itself."""
    ring, mask, diff = segments(max_bits), 0, others ^ one
    found = np.arange(len(others))
    for length in range(1, len(ring) + 1):
        low, width = ring[(start + length - 1) % len(ring)]
        mask |= ((1 << width) - 1) << low
        found = found[np.bitwise_count(diff[found] & np.uint64(mask)) <= length * max_bits // len(ring)]
    return found


def _forest(values: np.ndarray, start: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Links that connect whatever is connected among ``values``: each value is
    compared with those not yet reached, so there are fewer links than values
    however many pairs are near each other."""
    rest = values
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = _near(one, rest, start, max_bits)
            if len(near):
                yield rest[near], one
                queue.extend(rest[near])
                rest = np.delete(rest, near)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between different values of ``prints.fp`` that join the same
    groups as all pairs within ``max_bits`` bits would."""
    starts = {after + j: k for k in range(max_bits + 1)
              for after, span in [segments(max_bits)[(k + 1) % (max_bits + 1)]] for j in range(span)}
    keyed = prints.select("fp", F.explode(_chain_keys(F.col("fp"), max_bits)).alias("key")).select("key.*", "fp")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in chain(batches, [None]):
            rows = left if batch is None else batch if left is None else pd.concat([left, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            bit, part, fp = rows["bit"].to_numpy(), rows["part"].to_numpy(), rows["fp"].to_numpy()
            cuts = np.flatnonzero((bit[1:] != bit[:-1]) | (part[1:] != part[:-1])) + 1
            cuts = np.concatenate([[0], cuts, [len(rows)] if batch is None else []]).astype(int)
            left = None if batch is None else rows.iloc[cuts[-1]:]
            found = [np.empty((0, 2), np.int64)]
            for k in np.flatnonzero(np.diff(cuts) > 1):
                own = fp[cuts[k]:cuts[k + 1]].view(np.uint64)
                for near, one in _forest(own, starts[bit[cuts[k]]], max_bits):
                    found.append(np.stack([near, np.full(len(near), one)], axis=1).view(np.int64))
            found = np.concatenate(found)
            yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return (keyed.repartition("bit", "part").sortWithinPartitions("bit", "part")
            .mapInPandas(links, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``; the component is
    named by its smallest non-null id.

    Equal fingerprints are compared as one, so exact copies cost nothing.
    Texts without words share the fingerprint zero and thus a group.
    Repeated rows stay repeated; an empty table gives an empty result.
    """
    prints = stored(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                      shingle_words=shingle_words).select("doc_id", "fp"))
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    linked = connected_components(near_links(distinct, max_bits)) if max_bits else None
    if linked is None:
        groups = distinct.withColumnRenamed("first", "component_id")
    else:
        rooted = (distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
                  .withColumn("root", F.coalesce("root", "fp")))
        groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(groups.select("fp", "component_id"), "fp", "left").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                            shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group, columns as they were: the one with
    the smallest id, a row without id only where no other is there."""
    row_id = F.struct(docs[doc_id].isNull().alias("unnamed"), docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("content"))
    rows = docs.select(row_id.alias("id"), docs[text].alias("text"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    groups = near_duplicate_groups(rows.select("id", "text"), doc_id="id", shingle_words=shingle_words, max_bits=max_bits)
    chosen = groups.select(F.col("component_id").alias("id")).distinct()
    alike = Window.partitionBy("id").orderBy(F.xxhash64("row"))
    return (rows.select("id", "row").join(chosen, "id", "left_semi").withColumn("copy", F.row_number().over(alike))
            .where("copy = 1").select("row.*"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
