"""Personal data in texts, found by expanding around anchors.

An Aho-Corasick automaton scans each text once for anchors: at-signs, digits,
plus signs before digits, schemes and words that announce an identifier.  Around
each anchor a small parser works out where the item begins and ends and whether
it is valid.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.spans import of, written
from folio.llm.texts import map_texts
from folio.sources.tables import read_table

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")

SCHEMES = ("http://", "https://", "ftp://", "mailto:")
#: Words that announce an account or identity number.
CUES = ("iban", "account", "acct", "ssn", "passport", "konto", "cuenta", "compte")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[a-z]+:(?://)?[A-Za-z0-9._~:/?#\[\]@!$&'()*+,;=%-]*[A-Za-z0-9/]")
#: A web address names a person by a login, a home folder or a profile page.
_PERSON = re.compile(r"//[^/@\s]+@|^mailto:|/~\w|/(?:users?|profiles?|in|people)/\w|/@\w", re.I)
_ACCOUNT = re.compile(
    r"(?: ?(?:no|number|nr)\.?)?[ :#=]{0,3}"
    r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){10,30}|[0-9](?:[ -]?[0-9]){5,16})(?![A-Za-z0-9])"
)


def luhn(digits: str) -> bool:
    """Whether the last of ``digits`` is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban(text: str) -> bool:
    """Whether the check digits of an IBAN are right."""
    moved = text[4:] + text[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("email", 1))
    for d in "0123456789":
        automaton.add_word(d, ("digit", 1))
        automaton.add_word("+" + d, ("phone", 2))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("url", len(scheme)))
    for cue in CUES:
        for written in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(written, ("account", len(cue)))
    automaton.make_automaton()
    return automaton


def find_personal_data(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) by start, then kind as in :data:`KINDS`; ends
    are exclusive.  Spans of one kind don't overlap, those of two kinds may.

    ``email``: a local part and a domain of at least two labels.  ``ip``: four
    dotted numbers up to 255.  ``card``: 14 to 19 digits, single blanks or
    hyphens between them, with a right check digit.  ``phone``: a plus sign and
    10 to 15 digits.  ``url``: a web or mail address that names a person.
    ``account``: an account or identity number after a word that announces it;
    an IBAN must have right check digits.
    """
    found: list[tuple[int, int, str]] = []
    done = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended, valid or not

    def add(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            found.append((start, end, kind))

    for end, (anchor, size) in _anchors().iter(text):
        at = end + 1 - size
        if anchor == "digit":
            if at >= done["ip"]:
                for start, stop, valid in _addresses(text, at):
                    add("ip", start, stop, valid)
            if at >= done["card"]:
                m = _GROUPED.match(text, at)
                digits = re.sub("[ -]", "", m[0])
                add("card", *m.span(), 14 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                add("email", start, m.end(), True)
        elif anchor == "phone":
            if m := _PHONE.match(text, at):
                add("phone", *m.span(), 10 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "url":
            if at >= done["url"] and (m := _URL.match(text, at)):
                add("url", *m.span(), bool(_PERSON.search(m[0])))
        elif at >= done["account"] and not text[at - 1 : at].isalnum() and (m := _ACCOUNT.match(text, end + 1)):
            number = m[1].replace(" ", "")
            add("account", *m.span(1), number[0].isdigit() or iban(number))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _addresses(text: str, at: int) -> Iterator[tuple[int, int, bool]]:
    """The dotted numbers from ``at`` on, four at a time; what is left over is
    one invalid span, so that it isn't read again."""
    chain = _DOTTED.match(text, at)
    parts, start = chain[0].split("."), at
    for i in range(0, len(parts), 4):
        four = parts[i : i + 4]
        end = start + len(".".join(four))
        yield start, end, len(four) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-9:]) <= 255 for p in four)
        start = end + 1


def personal_data(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all but the text by default) with ``found``, the
    personal data of every whole text as structs (start, end, kind), positions
    in code points, end exclusive, sorted as in :func:`find_personal_data`.

    NULL and empty texts have none; repeated rows are each searched; an empty
    table gives an empty result.
    """

    def start():
        def search(texts: list[bytes]) -> list:
            found = (find_personal_data(t.decode()) for t in texts)
            return [[[{"start": a, "end": b, "kind": kind} for a, b, kind in spans] for spans in found]]

        return search

    keep = [c for c in df.columns if c != text_col] if keep is None else keep
    return map_texts(df, text_col, keep, "found array<struct<start:int,end:int,kind:string>>", start)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document, to mask it
    before training."""
    base = KINDS[:4]

    found = personal_data(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select(
        "doc_id",
        *[F.size(of("found", k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(written(of("found", *base)), 256).alias("base_sha256"),
        written("found").alias("spans"),
    )
