"""Byte-pair encoding and decoding as streams.

The encoder reads a text in pieces and emits a token as soon as no later
character can change it.  How many bytes it must see beyond a token follows
from the merge list alone (``Merges.lookahead``), so memory stays constant
however long a word or a text is.  The decoder turns the tokens' bytes into
text with a state machine that keeps only an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.tables import read

VOCABULARY = "word_bpe_49k.json"
#: Bytes of a long word that are merged at a time, besides the lookahead.
STEP = 1024
#: Stretches and words whose tokens each worker remembers.
REMEMBERED = 1 << 19
#: Letters of the longest word that is remembered.
LONGEST_REMEMBERED = 32
#: Characters that are encoded at a time, up to the next white space.
STRETCH = 1 << 16
#: Text is cut by white space; these four controls don't count as such.
CHUNK, SPACE = re.compile(r"[\S\x1c-\x1f]+"), re.compile(r"[^\S\x1c-\x1f]")
#: Stands for the end of a word inside this module; no byte has this letter.
END = "\n"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a vocabulary file:
    printable Latin-1 bytes stand for themselves, the others follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class Merges:
    """The merge list of a vocabulary whose words end in a marked letter."""

    def __init__(self, model: dict):
        mark = model["end_of_word_suffix"]
        short = lambda piece: piece[:-len(mark)] + END if piece.endswith(mark) else piece
        self.ids = {short(piece): i for piece, i in model["vocab"].items()}
        self.ranks = {(short(a), short(b)): k for k, (a, b) in enumerate(model["merges"])}
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """Letters after a token that suffice to fix it.

        Later text acts on earlier tokens only through a chain of merges, each
        taking (or leaving) the piece that the next one would have joined from
        its left.  Merges run in list order, so the next one stands later in
        the list and its right part starts with the piece in question.  Going
        through the list backwards gives the longest such chain.
        """
        reach: dict[str, int] = {}
        longest = 0
        for left, right in reversed(self.ranks):
            here = len(left) + reach.get(left, 0)
            longest = max(longest, here)
            for k in range(1, len(right) + 1):
                if reach.get(right[:k], 0) < here:
                    reach[right[:k]] = here
        return longest + max(map(len, self.ids))

    def merged(self, pieces: list[str]) -> list[str]:
        """``pieces`` after all merges: the earliest in the list first, from
        the left."""
        rank, none = self.ranks.get, len(self.ranks)
        each = [rank(pair, none) for pair in zip(pieces, pieces[1:], strict=False)]
        while each and (best := min(each)) < none:
            k = each.index(best)
            pieces[k] += pieces.pop(k + 1)
            del each[k]
            if k:
                each[k - 1] = rank((pieces[k - 1], pieces[k]), none)
            if k < len(each):
                each[k] = rank((pieces[k], pieces[k + 1]), none)
        return pieces

    def tokens(self, letters: str) -> Iterator[int]:
        """Token ids of one word, given as byte letters."""
        ids, size, at = self.ids, STEP + self.lookahead, 0
        while len(letters) - at > size:
            done = 0
            for piece in self.merged(list(letters[at:at + size])):
                if done + len(piece) > STEP:
                    break
                done += len(piece)
                yield ids[piece]
            at += done
        for piece in self.merged([*letters[at:-1], letters[-1] + END]):
            yield ids[piece]


class Codec:
    """Encoder and decoder of one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.merges = Merges(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        names = {i: piece for piece, i in (spec["model"]["vocab"] | self.special).items()}
        #: The bytes each token adds to the decoded text; tokens are parted by a blank.
        self.written = [f"{names[i]} ".encode() for i in range(len(names))]
        self.short_word = lru_cache(REMEMBERED)(self._word)
        self.short_chunk = lru_cache(REMEMBERED)(self._chunk)

    def word(self, word: str) -> bytes:
        return self.short_word(word) if len(word) <= LONGEST_REMEMBERED else self._word(word)

    def chunk(self, chunk: str) -> bytes:
        return self.short_chunk(chunk) if len(chunk) <= LONGEST_REMEMBERED else self._chunk(chunk)

    def _word(self, word: str) -> bytes:
        return array("I", self.merges.tokens(word.encode().decode("latin-1").translate(self.letters))).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a stretch without white space."""
        if not chunk.isascii():
            # Each letter is lowered by itself; str.lower() would treat a final sigma apart.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        return b"".join(map(self.word, self.split.findall(chunk.lower())))

    def encode(self, text: str) -> Iterator[array]:
        """Token ids, one array for each stretch of text."""
        for part in self.special_pattern.split(text) if "<|" in text else [text]:
            if part in self.special:
                yield array("I", [self.special[part]])
                continue
            at = 0
            while at < len(part):
                space = SPACE.search(part, at + STRETCH)
                end = space.start() if space else len(part)
                yield array("I", b"".join(map(self.chunk, CHUNK.findall(part, at, end))))
                at = end

    def decode(self, stream: Iterable[array]) -> Iterator[str]:
        """Text of a stream of ids, piece by piece; a character whose bytes
        are spread over several tokens appears when it is complete."""
        state, held = codecs.getincrementaldecoder("utf-8")("replace"), b""
        for ids in stream:
            if ids:
                data = held + b"".join(map(self.written.__getitem__, ids))
                held = data[-1:]
                yield state.decode(data[:-1])
        yield state.decode(b"", final=True)


def tokenized(docs: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id",
              keep: tuple[str, ...] = ("tokens", "decoded")) -> DataFrame:
    """Encode and decode every text with the vocabulary file ``vocabulary``.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit numbers), decoded_sha256 (of the decoded text in UTF-8), and what
    ``keep`` names: ``tokens`` (the ids as such bytes) and ``decoded`` (the
    text).  A null text counts as empty: no tokens.  Each row stands for
    itself, so repeated ids stay.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    kinds = {"tokens": "binary", "decoded": "string"}

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(content.value)
        for batch in batches:
            out = {name: [] for name in ["n_tokens", "ids_sha256", "decoded_sha256", *keep]}
            for text in batch["text"]:
                ids, decoded = Tally("tokens" in keep), Tally("decoded" in keep)
                for piece in codec.decode(map(ids.add, codec.encode(text or ""))):
                    decoded.add(piece.encode())
                out["n_tokens"].append(ids.size // 4)
                out["ids_sha256"].append(ids.digest.hexdigest())
                out["decoded_sha256"].append(decoded.digest.hexdigest())
                if "tokens" in keep:
                    out["tokens"].append(b"".join(ids.parts))
                if "decoded" in keep:
                    out["decoded"].append(b"".join(decoded.parts).decode())
            yield batch[["doc_id"]].assign(**out)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).mapInPandas(
        rows, ", ".join([f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string", *[f"{k} {kinds[k]}" for k in keep]]))


class Tally:
    """Size and hash of a stream of bytes, and the stream itself if it is to be kept."""

    def __init__(self, keep: bool):
        self.size, self.digest, self.keep, self.parts = 0, hashlib.sha256(), keep, []

    def add(self, part: array | bytes) -> array | bytes:
        data = part if isinstance(part, bytes) else part.tobytes()
        self.size += len(data)
        self.digest.update(data)
        if self.keep:
            self.parts.append(data)
        return part


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def tokenized_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return tokenized(read(spark, base, "documents"), default_vocabulary(), keep=())
