"""Finds personal data in texts and masks it.

Regular expressions propose spans. Validators then drop what cannot be right:
card numbers must pass the Luhn check, account numbers the mod-97 check, parts
of an IP address stay within 255. What is left gets a score for its kind, and
words nearby that go with the kind ("phone", "Konto") raise it. Addresses,
cards and international phone numbers are certain enough by their form; numbers
that could mean anything else, such as a local phone number, need such a word.

All expressions take time in proportion to the text, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans below this score are not reported.
LEAST_SCORE = 0.5
#: What a fitting word nearby adds to a score.
CONTEXT_SCORE = 0.3
#: Characters before and after a span in which such a word counts.
CONTEXT_CHARS = 40

SPAN_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
#: 13 to 19 digits with at most one blank or hyphen between two of them.
_CARD = re.compile(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![\w+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")
_NATIONAL_ID = re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")


class Span(NamedTuple):
    """A find; places are code points, ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    total = 0
    for k, digit in enumerate(reversed(digits)):
        double = int(digit) << (k & 1)
        total += double - 9 if double > 9 else double
    return total % 10 == 0


def mod97_valid(account: str) -> bool:
    """Whether the check digits of an international account number fit."""
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long runs of letters cost nothing."""
    at, free, size = text.find("@"), 0, len(text)
    backwards = text[::-1] if at >= 0 else ""
    while at >= 0:
        local = _LOCAL_PART.match(backwards, size - at, size - free)
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            free = domain.end()
            yield at - len(local[0]), free
        at = text.find("@", max(at + 1, free))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield m.span()


def _cards(least: int, most: int) -> Callable[[str], Iterator[tuple[int, int]]]:
    def find(text: str) -> Iterator[tuple[int, int]]:
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if least <= len(digits) <= most and luhn_valid(digits):
                yield m.span()

    return find


def _phones(text: str) -> Iterator[tuple[int, int]]:
    if "+" in text:
        yield from (m.span() for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    for m in _ACCOUNT.finditer(text):
        end = len(m[0])
        while end > 0:  # a word in capitals may follow the number
            if mod97_valid(m[0][:end].replace(" ", "")):
                yield m.start(), m.start() + end
                break
            end = m[0].rfind(" ", 0, end)


def _all(pattern: re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text))


class _Kind(NamedTuple):
    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    #: Beginnings of words that go with the kind, in lower case.
    context: str


#: In order of precedence: of overlapping finds of the added kinds, and of an
#: added and a certain kind, the first stays.
CERTAIN = (
    _Kind("email", _emails, 0.7, "mail|contact|write|schreib|courriel|correo"),
    _Kind("ip", _ips, 0.5, "ip|address|host|server|adresse|dirección"),
    _Kind("card", _cards(16, 19), 0.6, "card|credit|visa|pay|karte|carte|tarjeta"),
    _Kind("phone", _phones, 0.6, "phone|call|tel|fax|mobil|anruf|appel|llam"),
)
ADDED = (
    _Kind("account", _accounts, 0.7, "iban|account|bank|konto|compte|cuenta"),
    _Kind("short_card", _cards(13, 15), 0.3, CERTAIN[2].context),
    _Kind("national_id", _all(_NATIONAL_ID), 0.3, "ssn|social security|national id|ausweis|identité|identidad"),
    _Kind("local_phone", _all(_LOCAL_PHONE), 0.3, CERTAIN[3].context),
)
KINDS = tuple(k.name for k in (*CERTAIN, *ADDED))
_CONTEXT = {k.name: re.compile(rf"(?<!\w)(?:{k.context})") for k in (*CERTAIN, *ADDED)}
_HAS_DIGIT = re.compile("[0-9]")


def _score(text: str, kind: _Kind, start: int, end: int) -> float:
    around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    return kind.score + CONTEXT_SCORE * bool(_CONTEXT[kind.name].search(around.lower()))


def find_spans(text: str, least_score: float = LEAST_SCORE) -> list[Span]:
    """Personal data in ``text``, by kind and then by place."""
    digits = bool(_HAS_DIGIT.search(text))
    found = [
        Span(kind.name, *span, _score(text, kind, *span))
        for kind in CERTAIN
        if digits or kind.name == "email"
        for span in kind.find(text)
    ]
    if digits:
        taken = sorted((s.start, s.end) for s in found)
        added: list[Span] = []
        for kind in ADDED:
            proposed = (Span(kind.name, *span, _score(text, kind, *span)) for span in kind.find(text))
            new = _apart([s for s in proposed if s.score >= least_score], taken)
            if new:
                taken = sorted([*taken, *((s.start, s.end) for s in new)])
                added += new
        found += added
    return [s for s in found if s.score >= least_score]


def _apart(spans: list[Span], taken: list[tuple[int, int]]) -> list[Span]:
    """The spans that overlap none of ``taken``; both are in order of place."""
    out, k, reached = [], 0, 0
    for span in spans:
        while k < len(taken) and taken[k][0] < span.end:
            reached = max(reached, taken[k][1])
            k += 1
        if reached <= span.start:
            out.append(span)
    return out


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.end > at:
            out += [text[at : span.start], f"[{span.kind}]"] if span.start >= at else []
            at = span.end
    return "".join([*out, text[at:]])


def personal_data(text: Column | str, least_score: float = LEAST_SCORE) -> Column:
    """Column with the personal data in a text: kind, place in code points and score.

    Empty for null and for texts without any. Spans stand in the order of
    :data:`KINDS`, then by place. Only the added kinds can fall below
    ``least_score`` at its default.
    """

    @F.pandas_udf(SPAN_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in find_spans(t, least_score)] for t in texts], dtype=object)

    return spans(F.coalesce(text, F.lit("")))


def mask_personal_data(documents: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents with all personal data in ``text`` replaced by its kind,
    as in ``call [phone]``. Null stays null; other columns are unchanged."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else masked(t, find_spans(t, least_score)) for t in texts], dtype=object)

    return documents.withColumn("text", mask("text"))
