"""Dropping recurring lines by their templates.

Notices, menus and licence lines recur in many documents, often with another
number, date or name in them.  A template is what such lines share, token by
token: tokens with a digit or an @ count as variable fields, and in a line with
enough words one quarter of its tokens may vary freely, wherever it lies.  All
other tokens have to be equal at their places, and some of them must be words,
so rows of numbers, addresses and short sentences with a common start stay
apart.  A line is also a template of its own, as it stands.

A template found in several documents is boilerplate: the first document keeps
its line, all others lose theirs.  The longer what they share, the fewer
documents are enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read, stored, written

#: A template recurs if so many documents have it: a short one, a long line
#: as it stands, and a long line of which a part varies.
LEAST_DOCUMENTS, LEAST_SAME, LEAST_SIMILAR = 10, 2, 3
SHORT, SAME, SIMILAR = range(3)
#: A line is long with so many words or, in writing without blanks, characters.
LONG_WORDS, LONG_LINE = 5, 60
#: Words that lines must share if only their fields vary, if a quarter of their
#: tokens varies too, and for such lines to count as long.
FIELD_WORDS, QUARTER_WORDS, SIMILAR_WORDS = 3, 5, 15
FIELD, LETTER = re.compile("[0-9@]"), re.compile(r"[^\W\d_]")


def _hash(kind: int, parts: str) -> int:
    """A signed 64-bit number for a template, with its kind in the last two bits."""
    return int.from_bytes(xxhash.xxh3_64_digest(parts.encode()), signed=True) & ~3 | kind


def templates(line: str) -> list[int]:
    """The templates of ``line``; none for a blank line or one of numbers only."""
    tokens, fields = line.split(), FIELD.search(line) is not None
    if not tokens or fields and not LETTER.search(line):
        return []
    whole = " ".join(tokens)
    if fields:
        tokens = ["*" if FIELD.search(t) else t for t in tokens]
    size = len(tokens)
    cuts = [0, size // 4, size // 2, size * 3 // 4, size]
    words = [t[0].isalpha() for t in tokens]
    counts = [sum(words[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    n_words = sum(counts)
    found = [_hash(SAME if n_words >= LONG_WORDS or len(whole) >= LONG_LINE else SHORT, whole)]
    if fields and n_words >= FIELD_WORDS and 2 * n_words >= size:
        found.append(_hash(SHORT, f"{size} fields {' '.join(tokens)}"))
    if n_words >= QUARTER_WORDS:
        quarters = [xxhash.xxh3_64_hexdigest(" ".join(tokens[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)]
        for k in range(4):
            shared = n_words - counts[k]
            if shared >= QUARTER_WORDS and 2 * shared >= size:
                rest = " ".join(quarters[:k] + quarters[k + 1:])
                found.append(_hash(SIMILAR if shared >= SIMILAR_WORDS else SHORT, f"{size} without {k} {rest}"))
    return found


def recurring_templates(docs: DataFrame, text: str, doc_id: str, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(doc_id, templates): which templates each document has to lose."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [list({t for line in set((text or "").split("\n")) for t in templates(line)}) for text in batch["text"]]
            yield batch[["doc_id"]].assign(templates=own)

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = stored(docs.where(docs[doc_id].isNotNull()).select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
                  .mapInPandas(found, f"doc_id {kind}, templates array<long>")).select("doc_id", F.explode("templates").alias("template"))
    form = F.col("template").bitwiseAND(F.lit(3))
    enough = F.when(form == SAME, min(least, LEAST_SAME)).when(form == SIMILAR, min(least, LEAST_SIMILAR)).otherwise(least)
    # Stored, so that the join reads both sides anew and can split a template that most documents have.
    often = rows.groupBy("template").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= enough)
    # Rows that repeat an id are one document.  As a written table their ids are small enough to send, so the others stay where they are.
    repeated = written(docs.groupBy(docs[doc_id].alias("doc_id")).agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null").select("doc_id"))
    surplus = (rows.join(repeated, "doc_id", "left_semi").groupBy("template", "doc_id").agg((F.count("*") - 1).alias("more"))
               .groupBy("template").agg(F.sum("more").alias("more")))
    recurring = stored(often.join(surplus, "template", "left").where(F.col("n") - F.coalesce("more", F.lit(0)) >= enough).select("template", "first"))
    return (rows.join(recurring, "template").where(F.col("doc_id") > F.col("first"))
            .groupBy("doc_id").agg(F.collect_set("template").alias("templates")))


def drop_recurring_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(row, text, n_lines, n_dropped) for each row of ``docs``, which ``row`` holds as it was.

    ``text`` is what is left; a null text stays null.  Lines count if they have
    a token.  Rows without id keep all lines, and repeated rows of the first
    document all keep theirs.
    """
    marks = recurring_templates(docs, text, doc_id, least).withColumnRenamed("doc_id", "key")
    rows = docs.select(docs[doc_id].alias("key"), docs[text].alias("text"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def left(texts: pd.Series, recurring: pd.Series) -> pd.DataFrame:
        out = []
        for whole, gone in zip(texts, recurring, strict=True):
            lines = [] if whole is None else whole.split("\n")
            n_lines = sum(not line.isspace() and line != "" for line in lines)
            if gone is not None and whole is not None:
                drop = set(gone.tolist())
                kept = [line for line in lines if drop.isdisjoint(templates(line))]
                out.append(("\n".join(kept), n_lines, len(lines) - len(kept)))
            else:
                out.append((whole, n_lines, 0))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return rows.join(marks, "key", "left").select("row", left("text", "templates").alias("left")).select("row", "left.*")


def without_recurring_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without recurring lines in ``text``, columns as they were."""
    cleaned = drop_recurring_lines(docs, text, doc_id)
    return cleaned.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that recur in others."""
    return drop_recurring_lines(read(spark, base, "documents")).select("row.doc_id", "n_lines", "n_dropped", "text")
