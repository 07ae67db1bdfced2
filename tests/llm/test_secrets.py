"""The secret scanner against Python's own regular expressions.

All keys, passwords and tokens here are made up for the tests.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import secrets
from shoplens.llm.automaton import compiled

NAMED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


def plain(text):
    found = [(m.start(), 0, m.end()) for m in NAMED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(secrets.COUNTED[k], start, end) for start, k, end in sorted(found)]


@pytest.fixture(scope="module")
def scanner():
    return secrets.Scanner()


def counted(spans):
    return [span for span in spans if span[0] in secrets.COUNTED]


def test_spans_equal_those_of_plain_expressions(scanner):
    draw = random.Random(5)
    parts = ["password", "PassWd", "SECRET", "Token", "apikey", "api_key", "=", ":", '"', "'", " ", "  ", "abc", "abcdef123", "AKIA",
             "AKIA" + "Q" * 16, "0123456789abcdef", "deadbeef01", "é", "\n", "\U0001f600", "ABCDEFGH12", "-", "."]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(14)))
        assert counted(scanner.spans(text)) == plain(text), text


def test_a_short_value_hides_what_lies_in_it(scanner):
    assert scanner.spans("token=token: abcdefgh") == []
    assert scanner.spans("token=tokens: abcdefgh") == [("assign", 0, 12)]


def test_further_kinds(scanner):
    text = ("é ghp_" + "a1B2" * 9 + " eyJhbGci.eyJzdWIi.c2ln postgres://me:hunter2@db/x -----BEGIN RSA PRIVATE KEY-----\nMIIB\n-----END RSA PRIVATE KEY-----.")
    assert [(kind, text[start:end][:8], text[end]) for kind, start, end in scanner.spans(text)] == [
        ("prefixed_token", "ghp_a1B2", " "), ("web_token", "eyJhbGci", " "), ("login_in_address", "postgres", "d"), ("private_key", "-----BEG", ".")]


def test_long_lines_without_blanks(scanner):
    assert scanner.spans("z" * 10**6 + "0" * 10**6) == [("hex", 10**6, 2 * 10**6)]


def test_the_automaton_is_the_smallest():
    transitions, accepts = compiled(["(ab|ab|a[b])+"])
    assert len(accepts) == 4 and accepts.sum() == 1
    with pytest.raises(ValueError, match="rule"):
        compiled(["a(?=b)"])


def test_odd_rows(spark, odd_docs, no_docs):
    found = secrets.with_secrets(odd_docs, name="key")
    assert found.columns == odd_docs.columns and found.count() == odd_docs.count()
    assert found.where(F.size("key") > 0).count() == 0
    assert secrets.with_secrets(no_docs).count() == 0


def test_registered_result(spark, tmp_path):
    rows = [(1, "my Password = hunter22 and " + "0f" * 12), (2, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert got[1]["spans"] == "assign:3:22,hex:27:51" and (got[1]["n_assign"], got[1]["n_access"], got[1]["n_hex"]) == (1, 0, 1)
    assert got[2]["spans"] == "" and got[2]["base_sha256"] == got[3]["base_sha256"]
