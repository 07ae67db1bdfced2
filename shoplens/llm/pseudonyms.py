"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, phone and social security numbers, network
addresses, e-mail addresses, secrets and dates are found by their form and,
where it has one, by their check digit or range.  Each is replaced by another value of the same
form.  The replacement is a keyed permutation (a Feistel network) of all
values of that form: equal values get equal pseudonyms in every document, two
values never share one, and whoever holds the key can reverse it.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt, prod

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.tables import read

ROUNDS = 8
#: Values each worker remembers.
REMEMBERED = 1 << 16
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
#: The letters a letter can be exchanged for.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
ALPHABET_OF = {letter: alphabet for alphabet in ALPHABETS for letter in alphabet}
FORMS = re.compile(r"""
    (?<![A-Za-z0-9._%+-]) (?P<email> [A-Za-z0-9._%+-]++ @ (?:[A-Za-z0-9-]+\.)+ [A-Za-z]{2,} )
  | (?i:password|passwd|secret|token|api[_-]?key) \s? [=:] \s? ["']? (?P<secret> [A-Za-z0-9+/_-]{8,} )
  | \b (?P<access_key> AKIA[0-9A-Z]{16} ) \b
  | \b (?P<account> [A-Z]{2} [0-9]{2} (?: [ ]? [A-Z0-9]{4} ){2,7} (?: [ ]? [A-Z0-9]{1,3} )? ) \b
  | (?<![0-9.]) (?P<address> [0-9]{1,3} (?: \. [0-9]{1,3} ){3} ) (?! \.?[0-9] )
  | (?<![0-9-]) (?P<date> [0-9]{4}-[0-9]{2}-[0-9]{2} | [0-9]{2}[/.][0-9]{2}[/.][0-9]{4} ) (?![0-9-])
  | (?<![0-9-]) (?P<social> [0-9]{3}-[0-9]{2}-[0-9]{4} ) (?![0-9-])
  | (?<![0-9+-]) (?P<card> [0-9] (?: [ -]? [0-9] ){12,} ) (?! [0-9] | [/.][0-9] )
  | (?P<phone> \+ [0-9]{1,3} [ .-]? \(? [0-9]{1,4} \)? (?: [ .-]? [0-9]{2,4} ){1,4}
             | (?<![0-9-]) \(? [0-9]{3} \)? [ .-] [0-9]{3} [.-] [0-9]{4} ) (?![0-9-])
""", re.VERBOSE)
#: The same without cards, for the digits around them.
OTHER_FORMS = re.compile(re.sub(r"\n.*<card>.*", "", FORMS.pattern), re.VERBOSE)
#: Digits in the groups of a card number as it is usually written.
CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), *((n,) for n in range(13, 20))}
#: A line without any of these letters holds nothing to look for.
HINT = re.compile("[0-9@=:]")


class Permutation:
    """A keyed permutation of 0 to size - 1."""

    def __init__(self, key: bytes, form: str, size: int):
        self.size = size
        self.sides = (isqrt(size - 1) + 1, -(-size // (isqrt(size - 1) + 1))) if size > 1 else (1, 1)
        self.key, self.form = blake2b(key, digest_size=32).digest(), f"{form}:{size}:"

    def _noise(self, step: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{self.form}{step}:{half}".encode(), key=self.key, digest_size=32).digest())

    def _once(self, value: int, steps: range, sign: int) -> int:
        halves = list(divmod(value, self.sides[1]))
        for step in steps:
            own = step % 2
            halves[own] = (halves[own] + sign * self._noise(step, halves[1 - own])) % self.sides[own]
        return halves[0] * self.sides[1] + halves[1]

    def __call__(self, value: int, back: bool = False) -> int:
        steps = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
        value = self._once(value, steps, -1 if back else 1)
        while value >= self.size:  # the two halves span slightly more values than there are
            value = self._once(value, steps, -1 if back else 1)
        return value


def luhn_digit(digits: str) -> str:
    """The check digit of a card number without its last digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[::-2]]
    return str(-(sum(doubled) + sum(map(int, digits[-2::-2]))) % 10)


def card_at(groups: list[str], first: int, usual: bool) -> int:
    """How many groups of digits the longest valid card number has that starts at
    the group ``first``; 0 if there is none.  ``usual``: in the usual groups or not."""
    longest, digits = 0, ""
    for n, group in enumerate(groups[first:first + 19], 1):
        digits += group
        if len(digits) > 19:
            break
        if (len(digits) >= 13 and (tuple(map(len, groups[first:first + n])) in CARD_GROUPS) == usual
                and luhn_digit(digits[:-1]) == digits[-1]):
            longest = n
    return longest


def next_card(groups: list[str], start: int, stop: int) -> tuple[int, int] | None:
    """The groups of the next valid card number.  Expiry dates, codes and other
    numbers may stand next to it, so one in the usual groups goes first."""
    for first in range(start, stop):
        if n := card_at(groups, first, usual=True):
            return first, first + n
        if n := card_at(groups, first, usual=False):
            inside = ((k, k + m) for k in range(first + 1, first + n) if (m := card_at(groups, k, usual=True)))
            return next(inside, (first, first + n))
    return None


def account_digits(account: str) -> str:
    """The two check digits of an account number without blanks."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account[4:] + account[:2] + '00')) % 97:02d}"


class Pseudonyms:
    """Replaces values by their pseudonyms, or with ``back`` the other way."""

    def __init__(self, key: bytes, back: bool = False):
        self.permuted = lambda form, size, value: Permutation(key, form, size)(value, back)
        self.replace: Callable[[str, str], str] = lru_cache(REMEMBERED)(self._replace)

    def _letters(self, form: str, text: str, keep: int = 0) -> str:
        """``text`` with all letters and digits after the first ``keep`` exchanged for others of their kind."""
        places = [k for k, c in enumerate(text) if c in ALPHABET_OF][keep:]
        alphabets = [ALPHABET_OF[text[k]] for k in places]
        value = 0
        for k, alphabet in zip(places, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(text[k])
        # Which places hold which kind of letter is part of the form.
        shape = "".join(str(ALPHABETS.index(a)) for a in alphabets)
        value, out = self.permuted(f"{form}:{shape}", prod(map(len, alphabets)), value), list(text)
        for k, alphabet in zip(reversed(places), reversed(alphabets), strict=True):
            value, letter = divmod(value, len(alphabet))
            out[k] = alphabet[letter]
        return "".join(out)

    def _replace(self, form: str, text: str) -> str:
        """The pseudonym of ``text``, or ``text`` itself if it is no valid value of its form."""
        if form == "email":
            name, _, host = text.partition("@")
            host, _, top = host.rpartition(".")
            return f"{self._letters('name', name)}@{self._letters('host', host)}.{top}"
        if form == "card":
            digits = re.sub("[^0-9]", "", text)
            if luhn_digit(digits[:-1]) != digits[-1]:
                return text
            new = self._letters("card", digits[:-1])
            new = iter(new + luhn_digit(new))
            return "".join(next(new) if c.isdigit() else c for c in text)
        if form == "account":
            plain = text.replace(" ", "")
            if account_digits(plain) != plain[2:4]:
                return text
            new = plain[:4] + self._letters("account", plain[4:])
            new = iter(new[:2] + account_digits(new) + new[4:])
            return "".join(c if c == " " else next(new) for c in text)
        if form == "address":
            parts = [int(p) for p in text.split(".")]
            if max(parts) > 255:
                return text
            return ".".join(map(str, self.permuted("address", 1 << 32, int.from_bytes(bytes(parts))).to_bytes(4)))
        if form == "date":
            mark = text[4] if text[4] in "-" else text[2]
            year, month, day = map(int, text.split(mark) if mark == "-" else text.split(mark)[::-1])
            try:
                place = date(year, month, day).toordinal() - FIRST_DAY
            except ValueError:
                return text
            if not 0 <= place <= LAST_DAY - FIRST_DAY:
                return text
            new = date.fromordinal(FIRST_DAY + self.permuted("date", LAST_DAY - FIRST_DAY + 1, place))
            return new.isoformat() if mark == "-" else f"{new.day:02d}{mark}{new.month:02d}{mark}{new.year:04d}"
        if form == "access_key":
            return text[:4] + self._letters(form, text[4:])
        if form == "phone" and text[0] == "+":
            return self._letters(form, text, keep=len(re.match(r"\+([0-9]+)", text)[1]))
        return self._letters(form, text)

    def _cards(self, run: str, new: Callable[[re.Match], str], seen: Counter | None) -> str:
        """``run`` with its card numbers replaced, and by ``new`` what is between them."""
        spans = [m.span() for m in re.finditer("[0-9]+", run)]
        groups, out, at, done = [run[a:b] for a, b in spans], [], 0, 0
        while place := next_card(groups, at, len(groups)):
            first, end = place
            card = "".join(groups[first:end])
            while True:
                card = self.replace("card", card)
                digits = iter(card)
                groups[first:end] = ["".join(next(digits) for _ in range(a, b)) for a, b in spans[first:end]]
                # Next to other digits the new number could be taken for a part of another one and not be found again.
                if next_card(groups, max(at, first - 19), first + 1) == place:
                    break
            start, stop, digits = spans[first][0], spans[end - 1][1], iter(card)
            out += [OTHER_FORMS.sub(new, run[done:start]), *(next(digits) if c.isdigit() else c for c in run[start:stop])]
            at, done = end, stop
            if seen is not None:
                seen["card"] += 1
        return "".join([*out, OTHER_FORMS.sub(new, run[done:])])

    def text(self, text: str, seen: Counter | None = None) -> str:
        """``text`` with every value replaced; ``seen`` counts them by form."""

        def new(found: re.Match) -> str:
            form = found.lastgroup
            value, start = found[form], found.start(form) - found.start()
            other = self._cards(value, new, seen) if form == "card" else self.replace(form, value)
            if seen is not None and other != value and form != "card":
                seen[form] += 1
            return found[0][:start] + other + found[0][start + len(value):]

        return "\n".join(FORMS.sub(new, line) if HINT.search(line) else line for line in text.split("\n"))


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", doc_id: str = "doc_id", back: bool = False) -> DataFrame:
    """(doc_id, text, n_values, forms) for each row of ``docs``.

    ``forms`` lists the forms of the values replaced, in alphabetical order.
    With ``back`` pseudonyms made with the same ``key`` turn into the original
    values.  A null text stays null.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pseudonyms = Pseudonyms(key, back)
        for batch in batches:
            seen = [Counter() for _ in range(len(batch))]
            texts = [None if t is None else pseudonyms.text(t, s) for t, s in zip(batch["text"], seen, strict=True)]
            yield batch[["doc_id"]].assign(text=texts, n_values=[s.total() for s in seen], forms=[sorted(s) for s in seen])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
            .mapInPandas(rows, f"doc_id {kind}, text string, n_values long, forms array<string>"))


def private_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with pseudonyms; the key is the setting ``shoplens.pseudonym.key``.

    Without that setting a new random key is drawn, so that nobody can reverse
    the pseudonyms; equal values are then linked within this result only.
    """
    key = spark.conf.get("shoplens.pseudonym.key", None)
    return pseudonymise(read(spark, base, "documents"), key.encode() if key else os.urandom(32))
