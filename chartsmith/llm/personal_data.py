"""Find personal data by expanding anchors.

One pass of an Aho-Corasick automaton finds the characters and words that personal data
cannot do without: at-signs, plus signs, digits, address schemes and cues such as ``IBAN``.
Only around these anchors does a small parser look for the span's ends and check it, so plain
text costs one table look-up a character, and no text can make a parser go back far.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

# Every kind of span in the order in which spans with one start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "account", "secret")
SPANS = "array<struct<kind: string, start: long, end: long>>"

SCHEMES = ("://",)
# Words that announce an identifier, with the kind of what follows.
CUES = {
    "iban": "iban",
    "account": "account", "acct": "account", "passport": "account", "ssn": "account", "social security": "account",
    "password": "secret", "passwd": "secret", "token": "secret", "secret": "secret", "api key": "secret",
    "api_key": "secret", "apikey": "secret",
}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-"
_LOGIN = re.compile(r"[A-Za-z0-9._~%!$&'*+,;=-]++(?::[A-Za-z0-9._~%!$&'*+,;=:-]*+)?+@[A-Za-z0-9.-]++(?::[0-9]++)?+")
_IBAN = re.compile(r"[ :=#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:[ _]?(?:no\.?|number|num|nr\.?|id|#))?[ :=#]{1,3}([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19})(?![A-Za-z0-9])",
                      re.IGNORECASE)
_SECRET = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9+/_.=-]{12,})""")


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def iban_valid(account: str) -> bool:
    """Whether an international account number has the right remainder."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _only_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


class _Scan:
    """The parsers for one text; each remembers where its last span ended."""

    def __init__(self, text: str):
        self.text, self.found = text, []
        self.past = dict.fromkeys(("at", *KINDS), 0)

    def at_sign(self, at: int) -> None:
        """An address: what may stand before the at-sign, back to the last span, and a domain."""
        low = max(self.past["email"], self.past["at"])
        start, self.past["at"] = low + len(self.text[low:at].rstrip(_LOCAL)), at + 1
        domain = _DOMAIN.match(self.text, at + 1) if start < at else None
        if domain:
            self.found.append(("email", start, domain.end()))
            self.past["email"] = domain.end()

    def digit(self, at: int) -> None:
        """A network address or a card number that starts with this digit."""
        if at >= self.past["ip"]:
            address = _IP.match(self.text, at)
            if address and all(_at_most_255(part) for part in address[0].split(".")):
                self.found.append(("ip", at, address.end()))
            self.past["ip"] = (address or _DIGITS.match(self.text, at)).end()
        if at >= self.past["card"] and (number := _CARD.match(self.text, at)):
            self.past["card"] = number.end()
            digits = number[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn_valid(digits):
                self.found.append(("card", at, number.end()))

    def plus(self, at: int) -> None:
        """An international telephone number."""
        number = _PHONE.match(self.text, at)
        if number and 9 <= len(_only_digits(number[0])) <= 15:
            self.found.append(("phone", at, number.end()))

    def scheme(self, at: int) -> None:
        """A web address that carries a user's name, and a password if it has one."""
        name = self.text[max(self.past["login"], at - 16):at]
        login = _LOGIN.match(self.text, at + 3)
        if login and name[-1:].isalnum():
            self.found.append(("login", at - len(name) + len(name.rstrip(_SCHEME_NAME)), login.end()))
            self.past["login"] = login.end()

    def cue(self, at: int, word: str) -> None:
        """The account number or secret that a word announces."""
        kind, after = CUES[word], at + len(word)
        if at and self.text[at - 1].isalnum() or at < self.past[kind]:
            return
        value = {"iban": _IBAN, "account": _ACCOUNT, "secret": _SECRET}[kind].match(self.text, after)
        if not value:
            return
        self.past[kind] = value.end()
        if kind == "iban" and not iban_valid(value[1].replace(" ", "")):
            return
        if kind == "secret" and not (any(map(str.isdigit, value[1])) and any(map(str.isalpha, value[1]))):
            return
        self.found.append((kind, *value.span(1)))


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", (_Scan.at_sign, 0, None))
    found.add_word("+", (_Scan.plus, 0, None))
    for digit in "0123456789":
        found.add_word(digit, (_Scan.digit, 0, None))
    for scheme in SCHEMES:
        found.add_word(scheme, (_Scan.scheme, len(scheme) - 1, None))
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize(), cue.title()):
            found.add_word(form, (_Scan.cue, len(cue) - 1, cue))
    found.make_automaton()
    return found


def personal_spans() -> Callable[[str | None], list[Span]]:
    """A function that lists the spans of a text, ends exclusive, by start and kind."""
    anchors, order = _anchors(), {kind: i for i, kind in enumerate(KINDS)}

    def spans(text: str | None) -> list[Span]:
        if not text:
            return []
        scan = _Scan(text)
        for last, (parse, back, word) in anchors.iter(text):
            if word:
                parse(scan, last - back, word)
            else:
                parse(scan, last - back)
        return sorted(scan.found, key=lambda s: (s[1], order[s[0]], s[2]))

    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns a row for each row of ``docs``: ``doc_id`` and ``spans``, an array of ``kind``,
    ``start`` and ``end`` in code points (end exclusive), ordered by start.  Null and empty
    texts have no spans; repeated rows are reported as often as they stand.

    * ``email``, ``ip``, ``card`` (with a right check digit) and ``phone`` (international);
    * ``login``: a web address with a user's name in it;
    * ``iban``, ``account`` and ``secret``: numbers and passwords that a word announces.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spans = personal_spans()
        for rows in batches:
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in spans(text)] for text in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "spans": found})

    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id {kind}, spans {SPANS}")


def spans_of(spans: str, *kinds: str) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def span_list(spans: str, kinds: tuple[str, ...] = KINDS) -> Column:
    """The spans of the given kinds as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans_of(spans, *kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
