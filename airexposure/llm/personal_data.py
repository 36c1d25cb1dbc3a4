"""Finding e-mail addresses, IP addresses, card and phone numbers in texts, disguised ones too.

The plain patterns are applied to the text as it is.  A text that holds disguises (letters of other
scripts that look Latin, full-width characters, digits spelled as words, "(at)" and "dot") is also
rewritten piece by piece into plain characters.  The pieces' positions are kept, so identifiers
found in the rewritten text are mapped back to the characters of the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airexposure.llm.frames import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can't begin within a run of digits, and looking there would cost quadratic time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, and the Latin letters.
LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнАВЕКМНОРСТХУІЈЅαορνικτΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcyxijsdhkmtbhABEKMHOPCTXYIJSaopvuktABEZHIKMNOPTYX", strict=False))
DIGIT_WORDS = "zero one two three four five six seven eight nine".split()
_digit = "(?:" + "|".join(DIGIT_WORDS) + ")"
# Marked disguises stand for themselves; a bare "at" counts only with a bare "dot" after the next word.
DISGUISE = re.compile(
    r"(?P<at>\s?[(\[{<]\s?at\s?[)\]}>]\s?| at (?=[\w-]+ dot \w))"
    r"|(?P<dot>\s?[(\[{<]\s?dot\s?[)\]}>]\s?| dot (?=\w))"
    rf"|(?P<digits>\b{_digit}(?:[ -]{_digit})+\b"
    # A single one counts next to a digit or a dot, be they spelled or not.
    rf"|(?<=[0-9.])\b{_digit}\b|(?<=[0-9.)\]}}>][ -])\b{_digit}\b|(?<=\bdot ){_digit}\b"
    rf"|\b{_digit}\b(?=[ -]?[0-9]|\.[0-9]|\.{_digit}\b|\s?[(\[{{<]?\s?dot\b))"
    r"|(?P<char>[^\x00-\x7f\xc0-ɏ])", re.IGNORECASE)


def emails(text: str) -> list[Span]:
    """Leftmost matches of the address pattern, found from each @ outwards."""
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            floor = domain.end()
            found.append((start, floor))
        at = text.find("@", max(at + 1, floor))
    return found


def ips(text: str) -> list[Span]:
    def is_byte(part: str) -> bool:
        part = part.lstrip("0")
        return len(part) < 3 or len(part) == 3 and part <= "255"
    return [m.span() for m in IP.finditer(text) if all(map(is_byte, m.group().split(".")))]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def cards(text: str) -> list[Span]:
    found = []
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(m.span())
    return found


def phones(text: str) -> list[Span]:
    return [m.span() for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m.group())) <= 15]


FINDERS = dict(zip(KINDS, (emails, ips, cards, phones)))


class Rewritten:
    """A text with its disguises replaced, and the way back to source positions."""

    def __init__(self, text: str):
        parts, self.new, self.old, self.changed = [], [0], [0], []
        size = end = 0
        for m in DISGUISE.finditer(text):
            plain = self._plain(m)
            if plain is None:
                continue
            parts += text[end:m.start()], plain
            size += m.start() - end
            self.new += size, size + len(plain)
            self.old += m.start(), m.end()
            self.changed.append(size)
            size, end = size + len(plain), m.end()
        self.text = "".join(parts) + text[end:]

    @staticmethod
    def _plain(m: re.Match) -> str | None:
        if m.lastgroup == "digits":
            words = m.group().casefold().replace("ı", "i").replace("\u0307", "")  # letters that the pattern takes for an s or i
            return "".join(str(DIGIT_WORDS.index(word)) for word in re.split("[ -]", words))
        if m.lastgroup == "char":
            char = m.group()
            plain = LOOKALIKES.get(char) or unicodedata.normalize("NFKC", char)
            if plain.isdecimal() and not plain.isascii():
                plain = "".join(str(unicodedata.decimal(c)) for c in plain)
            return plain if plain != char and plain.isascii() else None
        return "@" if m.lastgroup == "at" else "."

    def source(self, span: Span) -> Span | None:
        """The span in the source, or None if it holds nothing that was replaced."""
        start, end = span
        first = bisect_right(self.changed, start - 1)
        if first == len(self.changed) or self.changed[first] >= end:
            return None
        k = bisect_right(self.new, start) - 1  # inside a replacement: from its beginning
        left = self.old[k] + (0 if k % 2 else start - self.new[k])
        k = bisect_right(self.new, end - 1) - 1  # inside a replacement: up to its end
        right = self.old[k + 1] if k % 2 else self.old[k] + end - self.new[k]
        return left, right


def find(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Spans by kind: the plain ones, and those found only behind disguises.

    A disguised span is left out if a plain one of any kind covers it; both stay if they only overlap.
    """
    plain = {kind: finder(text) for kind, finder in FINDERS.items()}
    disguised: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    rewritten = Rewritten(text)
    if rewritten.changed:
        taken = sorted(span for spans in plain.values() for span in spans)
        ends = list(accumulate((end for _, end in taken), max))
        for kind, finder in FINDERS.items():
            for span in filter(None, map(rewritten.source, finder(rewritten.text))):
                before = bisect_right(taken, (span[0], len(text) + 1)) - 1
                if before < 0 or ends[before] < span[1]:
                    disguised[kind].append(span)
    return plain, disguised


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document, one row for each row of ``docs``.

    Returns doc_id, the number of identifiers of each kind (n_email, n_ip, n_card, n_phone),
    base_sha256 (digest of the spans that the plain patterns find) and spans (all of them), written
    kind:start:end by kind and start, in characters, end exclusive.  A null text counts as empty:
    no identifiers, the digest of the empty string and empty spans.
    """
    def written(spans: dict[str, list[Span]]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(spans[kind]))

    def rows(doc_ids: list, texts: list[str]) -> dict:
        out: dict[str, list] = {"doc_id": doc_ids, **{f"n_{kind}": [] for kind in KINDS}, "base_sha256": [], "spans": []}
        for text in texts:
            plain, disguised = find(text)
            both = {kind: plain[kind] + disguised[kind] for kind in KINDS}
            for kind in KINDS:
                out[f"n_{kind}"].append(len(both[kind]))
            out["base_sha256"].append(hashlib.sha256(written(plain).encode()).hexdigest())
            out["spans"].append(written(both))
        return out

    return map_texts(docs, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                           "base_sha256 string, spans string", rows)


def mask_text(text: str) -> str:
    """The text with each identifier replaced by its kind, as in <EMAIL>."""
    plain, disguised = find(text)
    spans = sorted((start, end, kind) for found in (plain, disguised) for kind in KINDS for start, end in found[kind])
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += text[done:start], f"<{kind.upper()}>"
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the identifiers in ``text`` masked; null texts and other columns stay."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask_text, na_action="ignore")

    return docs.withColumn("text", masked(F.col("text").cast("string")))
