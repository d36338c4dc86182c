"""Personal data in texts: anchors first, then a local parser for each kind.

One Aho-Corasick pass finds the characters and words that personal data cannot
do without: at-signs, plus signs, digits, schemes of web addresses and words
that announce an account.  At each anchor a small parser expands to the left
and right, and validates what it found.  No other part of a text is parsed.
"""

from __future__ import annotations

import re
import string

import ahocorasick
from pyspark.sql import DataFrame

from ledgerlake.llm.batches import map_texts

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")

LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A web address that names a person: by a user before the host, or a home page.
ADDRESS = re.compile(r"://(?:[^\s/@<>\"']+@[A-Za-z0-9.-]+|[A-Za-z0-9.-]+/(?:~|users?/|u/|in/)[A-Za-z0-9._-]+)[^\s<>\"']*")
ACCOUNT = re.compile(r"[ .:#=]{0,3}(?:number|no|nr)?[ .:#=]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){7,16})(?![A-Za-z0-9])")

CUES = {"@": "email", "+": "phone", **{d: "number" for d in string.digits},
        "http://": "address", "https://": "address", "ftp://": "address",
        **{form: "account" for w in ("iban", "account", "acct", "konto", "compte", "cuenta")
           for form in (w, w.capitalize(), w.upper())}}


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = "0246813579"
    return sum(int(d) if i % 2 == 0 else int(doubled[int(d)]) for i, d in enumerate(reversed(digits))) % 10 == 0


def iban(code: str) -> bool:
    """Whether an international account number has the right remainder."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(text: str) -> str:
    return text.replace(" ", "").replace("-", "")


class PersonalData:
    """Finds the spans of one text after another."""

    def __init__(self):
        self.anchors = ahocorasick.Automaton()
        for cue, kind in CUES.items():
            self.anchors.add_word(cue, (len(cue), kind))
        self.anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(kind, start, end)`` by kind and start; kinds count from 0 in :data:`KINDS`, ends are exclusive."""
        found, free = [], [0] * len(KINDS)  # free: from where the next span of a kind may begin

        def expand(kind: int, pattern, at: int, valid) -> None:
            """What the pattern matches at an anchor is used up, whether it is valid or not."""
            if at >= free[kind] and (m := pattern.match(text, at)):
                free[kind] = m.end()
                if valid(m.group()):
                    found.append((kind, at, m.end()))

        for last, (size, cue) in self.anchors.iter(text):
            at = last + 1 - size
            if cue == "number":
                if at >= free[1] and not IP.match(text, at):
                    free[1] = DIGITS.match(text, at).end()  # no other place in these digits begins an address
                expand(1, IP, at, lambda s: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in s.split(".")))
                expand(2, CARD, at, lambda s: 16 <= len(d := _digits(s)) <= 19 and luhn(d))
            elif cue == "phone":
                expand(3, PHONE, at, lambda s: 8 <= sum(c in string.digits for c in s) <= 15)
            elif cue == "email":
                start = at
                while start > free[0] and text[start - 1] in LOCAL_PART:
                    start -= 1
                if start < at and (m := DOMAIN.match(text, at)):
                    found.append((0, start, m.end()))
                    free[0] = m.end()
            elif cue == "address":
                if at >= free[4] and (m := ADDRESS.match(text, last - 2)):
                    end = m.start() + len(m.group().rstrip(".,;:!?)"))
                    found.append((4, at, end))
                    free[4] = end
            elif m := ACCOUNT.match(text, last + 1):
                code = _digits(m.group(1))
                if m.start(1) >= free[5] and (code[0] in string.digits or iban(code)):
                    found.append((5, *m.span(1)))
                    free[5] = m.end()
        return sorted(found)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every document: ``doc_id, spans``, an array of ``(kind, start, stop, value)``.

    Positions count code points, ``stop`` is exclusive, and spans are ordered by
    kind (see :data:`KINDS`) and start; spans of different kinds may overlap.

    * ``email``: a local part, an at-sign and a domain with a dot.
    * ``ip``: four numbers of at most 255.
    * ``card``: 16 to 19 digits, single spaces or hyphens between them, right check digit.
    * ``phone``: a plus sign and 8 to 15 digits with usual punctuation.
    * ``address``: a web address with a user name in it.
    * ``account``: an account number after a word for it; international ones are checked.

    A null or empty text has an empty list.  Repeated rows and null ids are kept.
    """

    def begin():
        finder = PersonalData()
        return lambda texts: [[[{"kind": KINDS[k], "start": a, "stop": b, "value": t[a:b]}
                                for k, a, b in finder.spans(t)] if t else [] for t in texts]]

    return map_texts(docs, [doc_id], text,
                     "spans array<struct<kind: string, start: int, stop: int, value: string>>", begin)
