"""Secrets in texts: passwords, keys and tokens, found by all rules in one pass.

Each rule is a regular expression.  All of them together are compiled into one
deterministic automaton that reads a text's bytes once, from the end to the
start, and marks every place at which some rule's match begins.  From the
leftmost mark on, the rule's own small automaton reads forward to the end of
its longest match, and the next match of that rule begins behind it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.automaton import compiled, linked_rows
from shoplens.llm.tables import read


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like.

    ``pattern`` says how far a match reaches.  With ``least`` a match only
    counts as a secret if it fits that stricter pattern as well; the others
    are passed over, so that nothing inside them is found either.
    """

    kind: str
    pattern: str
    least: str | None = None


_NAMED = """(?i:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]%s)"""
RULES = (
    Rule("assign", _NAMED % "+", _NAMED % "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("prefixed_token", "(gh[opsur]_|xox[abprs]-|AIza|sk_live_)[A-Za-z0-9_-]+", "(gh[opsur]_|xox[abprs]-|AIza|sk_live_)[A-Za-z0-9_-]{20,}"),
    Rule("login_in_address", r"(https?|ftp|postgres(ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9._~%+-]+:[^ \t-\r/@]+@"),
)
#: Kinds that are counted one by one.
COUNTED = ("assign", "access", "hex")


class Scanner:
    """Finds the matches of ``rules`` in the bytes of a text."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = rules
        self.starts = compiled([rule.pattern for rule in rules], anywhere=True, backward=True)
        self.ends = [compiled([rule.pattern, rule.least or rule.pattern]) for rule in rules]
        self._linked = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_linked": None}

    @staticmethod
    def _longest(row: list, data: bytes, start: int, classes: bytes) -> tuple[int, bool]:
        """The end of the longest match from ``start``, and whether it is a secret."""
        end, accepted, at = start, 0, start
        while row:
            if row[-1]:
                end, accepted = at, row[-1]
            if at == len(data):
                break
            row, at = row[classes[data[at]]], at + 1
        return end, accepted == 3

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) of every secret by start, then in the order of the
        rules; in code points, the end not included.  Null has none."""
        data = (text or "").encode()
        if self._linked is None:
            self._linked = linked_rows(*self.starts), [linked_rows(*automaton) for automaton in self.ends]
        (classes, first), forward = self._linked
        row, marks = first, [(len(data), first[-1])] if first[-1] else []
        for before, byte in enumerate(reversed(data.translate(classes)), 1):
            row = row[byte]
            if row[-1]:
                marks.append((len(data) - before, row[-1]))
        free, found = [0] * len(self.rules), []
        for start, rules in reversed(marks):
            for k, rule in enumerate(self.rules):
                if rules >> k & 1 and start >= free[k]:
                    classes, row = forward[k]
                    free[k], secret = self._longest(row, data, start, classes)
                    if secret:
                        found.append((rule.kind, start, free[k]))
        return list(_in_code_points(found, data))


def _in_code_points(spans: list[tuple[str, int, int]], data: bytes) -> Iterator[tuple[str, int, int]]:
    """``spans`` of bytes, sorted by start, as spans of code points."""
    at = passed = 0
    for kind, start, end in spans:
        passed += len(data[at:start].decode())
        at = start
        yield kind, passed, passed + len(data[start:end].decode())


def with_secrets(docs: DataFrame, text: str = "text", name: str = "secrets", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with the spans of secrets in ``text`` as an array (kind, start, end) in the column ``name``.

    Every row keeps its place: null and empty texts get an empty array,
    repeated rows equal ones.  A column called ``name`` is replaced.
    """
    scanner = Scanner(rules)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in scanner.spans(text)] for text in texts])

    return docs.withColumn(name, scan(text))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _number(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = with_secrets(read(spark, base, "documents").select("doc_id", "text")).drop("text")
    counted = F.filter("secrets", lambda s: s["kind"].isin(*COUNTED))
    return found.select(
        "doc_id", *[_number(kind).alias(f"n_{kind}") for kind in COUNTED],
        F.sha2(_listed(counted), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
