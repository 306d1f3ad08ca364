"""Find personal data by anchors.

One Aho-Corasick pass finds at-signs, schemes and words that announce an
account number. From each anchor a small parser works outwards to the ends of
the email address, web address or account number, and checks it. IP addresses,
card numbers and phone numbers start with a digit or a plus sign and are found
by patterns.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from loanworks.llm.spans import Span, mark_spans

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_ADDRESS = re.compile(r"[A-Za-z0-9._~%+:-]+@[A-Za-z0-9.-]+[^\s<>\"']*|[A-Za-z0-9.-]+(?::[0-9]+)?/(?:~|users?/|profiles?/|in/)[A-Za-z0-9._-]+")
NUMBER = re.compile(r"(?: (?:number|no\.?|nr\.?))?[ :#=]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){5,17})(?![A-Za-z0-9])")
CUES = ("account", "acct", "iban", "konto", "compte", "cuenta", "passport", "ssn")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("://", ("address", 3))
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            found.add_word(form, ("account", len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def valid_account(value: str) -> bool:
    """An international account number must pass its check digits; a national one is digits alone."""
    value = value.replace(" ", "").replace("-", "")
    if value.isdigit():
        return True
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def find_personal_data(text: str) -> list[Span]:
    """Spans of all kinds in one text; those of one kind do not overlap."""
    spans: list[Span] = []
    ends = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _anchors().iter(text):
        after = last + 1
        if after - length < ends[kind]:
            continue
        if kind == "email":
            start = last
            while start > ends[kind] and text[start - 1] in LOCAL:
                start -= 1
            match = DOMAIN.match(text, after) if start < last else None
        elif kind == "address":
            match = USER_ADDRESS.match(text, after)
            start = after - length
            while match and start > ends[kind] and text[start - 1] in LOCAL:
                start -= 1
        else:
            match = NUMBER.match(text, after)
            start = match.start(1) if match else 0
            if match and not valid_account(match[1]):
                match = None
        if match:
            spans.append((kind, start, match.end()))
            ends[kind] = match.end()
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def personal_data(docs: DataFrame) -> DataFrame:
    """Mark personal data in every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row with ``doc_id`` and ``spans``, a list of (kind, start,
    end) in code points, sorted by start. Kinds: email, ip, card, phone;
    ``address``, a web address that names a user; ``account``, an account,
    passport or social security number after a word that announces it. Null and
    empty texts have no spans. Repeated rows and null ids are handled row by row.
    """
    return mark_spans(docs, find_personal_data, KINDS)
