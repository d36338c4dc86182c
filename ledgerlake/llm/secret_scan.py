"""Secrets in texts: known forms, and strings too novel to be code or words.

A secret is random, so a compressor that already knows identifiers and the text
around a string still has to spell it out.  For each candidate the scan measures
how many bytes it adds to the compressed surroundings, with a zstandard
dictionary of identifiers and prose as a start.  Known forms of secrets are
reported with that figure; other strings are reported if they stand in a
sensitive context and hardly compress.
"""

from __future__ import annotations

import re

import zstandard
from pyspark.sql import DataFrame

from ledgerlake.llm.batches import map_texts

#: Kinds in the order in which spans of the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A string that may be a secret, and the words just before it that make it a candidate.
STRING = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
SENSITIVE = re.compile(r"(?ai:credential|authorization|bearer|private|signature|client|access|auth|key|pwd|pass(?:phrase|code)?)s?"
                       r"[A-Za-z_]{0,12}[\"']?[ \t]{0,4}[:=]?[ \t]{0,4}[\"']?\Z")

#: What the compressor knows before it sees a text: common identifiers and settings.
KNOWN = """
import from return function class public private static const let var void string int float bool true false null none
def self args kwargs value values name names index length size count list array dict object type default options option
config configuration settings environment production development staging test tests example sample placeholder changeme
username user users email account client server host hostname localhost port database connection url uri http https www
api key apikey api_key access_key secret_key client_id client_secret token access_token refresh_token auth authorization
bearer basic password passwd credential credentials private_key public_key signature certificate session cookie header
request response status error message data json xml html text file files path directory folder project version update
get set put post delete create read write open close start stop run build install package module service manager handler
controller factory provider registry repository application component template document element container background
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 ffffffffffffffff xxxxxxxxxxxxxxxx
""".encode()

#: Characters around a candidate that count as its surroundings.
AROUND = 200
#: Added bytes per character from which a string in a sensitive context is reported:
#: random letters and digits need 0.75 and more, words and identifiers under 0.65.
NOVEL = 0.7
#: An identifier of joined words, and the bytes per character that it needs besides when
#: spelled as separate words: known words stay under that, random letters in this shape don't.
IDENTIFIER, JOINED = re.compile(r"[A-Z]?[a-z]{2,}(?:[A-Z][a-z]{2,})*"), 0.2


def is_word(string: str) -> bool:
    """Whether a string is letters of one case only."""
    return string.isalpha() and (string.islower() or string.isupper())


class SecretScanner:
    """Finds the spans of one text after another."""

    def __init__(self, novel: float = NOVEL):
        known = zstandard.ZstdCompressionDict(KNOWN, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False)
        self.novel = novel

    def novelty(self, text: str, start: int, end: int) -> float:
        """Compressed bytes that a string adds to its surroundings, per character."""
        before, after = text[max(0, start - AROUND):start], text[end:end + AROUND]
        size = lambda t: len(self.compressor.compress(t.encode()))
        return max(0, size(after + before + text[start:end]) - size(after + before)) / (end - start)

    def is_novel(self, text: str, start: int, end: int, novelty: float) -> bool:
        """Whether a string of this novelty is reported; identifiers are measured word by word as well."""
        if novelty < self.novel or not IDENTIFIER.fullmatch(text, start, end):
            return novelty >= self.novel
        words = re.sub("(?<=[a-z])(?=[A-Z])", " ", text[start:end]).lower()
        return self.novelty(text[:start] + words + text[end:], start, start + len(words)) >= self.novel + JOINED

    def spans(self, text: str) -> list[tuple[int, int, int, float]]:
        """``(start, kind, end, novelty)`` by start and kind; kinds count from 0 in :data:`KINDS`."""
        found = []
        if ":" in text or "=" in text:
            found += [(m.start(), 0, m.end(), *m.span(1)) for m in ASSIGN.finditer(text) if len(m.group(1)) >= 6]
        found += [(m.start(), 1, m.end(), *m.span()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end(), *m.span()) for m in HEX.finditer(text)]
        spans = [(start, kind, end, self.novelty(text, a, b)) for start, kind, end, a, b in found]
        for m in STRING.finditer(text):
            a, b = m.span()
            if (not is_word(m.group()) and SENSITIVE.search(text[max(0, a - 48):a])
                    and not any(start < b and a < end for start, _, end, _, _ in found)):
                if self.is_novel(text, a, b, novelty := self.novelty(text, a, b)):
                    spans.append((a, 3, b, novelty))
        return sorted(spans)


def find_secrets(docs: DataFrame, novel: float = NOVEL, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every document: ``doc_id, spans``, an array of ``(kind, start, stop, novelty)``.

    Positions count code points, ``stop`` is exclusive, and spans are ordered by
    start and kind (see :data:`KINDS`).  ``novelty`` is the number of compressed
    bytes that the string adds per character.

    * ``assign``: a password, secret, token or API key given a value of 6 or more characters.
    * ``access``: an access key id (``AKIA`` and 16 or more capitals and digits).
    * ``hex``: 24 or more hexadecimal digits.
    * ``novel``: another string of 12 or more characters after a sensitive word whose
      novelty is at least ``novel``; letters of one case only are taken for a word.

    A null or empty text has an empty list.  Repeated rows and null ids are kept.
    """

    def begin():
        scanner = SecretScanner(novel)
        return lambda texts: [[[{"kind": KINDS[k], "start": a, "stop": b, "novelty": n}
                                for a, k, b, n in scanner.spans(t)] if t else [] for t in texts]]

    return map_texts(docs, [doc_id], text,
                     "spans array<struct<kind: string, start: int, stop: int, novelty: double>>", begin)
