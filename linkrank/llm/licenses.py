"""Licences that texts name or quote, by ordered signature rules.

Each rule is a pattern with a keyword, and only texts that hold the keyword are
searched for it.  Where detections overlap, one that lies within another of the
same or a higher priority gives way: in "GNU Lesser General Public License" the
general licence is not named.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.license_signatures import NAMES, SENTENCES, TAGS
from linkrank.llm.words import PLAIN

VERSION = "(?: v ?| ?v(?=[0-9])| version | )"
#: Priorities, highest first, and how sure a detection of each is.
PHRASE, TAG, SENTENCE, GRANT, NAME = range(5)
SURE = {PHRASE: 0.95, TAG: 1.0, SENTENCE: 0.9, GRANT: 0.95, NAME: 0.6}
GRANTED = (
    "(?:licen[sc]ed|released|distributed|redistributed|available|published|provided|covered|governed|shared|used)"
    "(?: by| under)(?: the)?(?: terms of)?(?: the)?(?: a)?"
)
_SPACES = re.compile(b"  +")
_KIND = "array<struct<label: string, priority: int, first_word: long, last_word: long>>"


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    priority: int


def _signature(label: str, keyword: str, pattern: str, priority: int) -> Signature:
    return Signature(label, keyword.encode(), re.compile(f"(?<= )(?:{pattern})(?= )".encode()), priority)


def _rows(table: str) -> Iterator[list[str]]:
    for line in table.strip().splitlines():
        yield [cell.strip() for cell in line.split("|", table.count("|", 0, table.index("\n", 1)))]


def signatures() -> list[Signature]:
    """All rules in order: tags, sentences, grants under a name, and names alone."""
    rules = [_signature(label, "spdx license", f"spdx license identifier {name}(?: only| or later)?", TAG) for label, name in _rows(TAGS)]
    rules += [_signature(label, keyword, pattern, SENTENCE) for label, keyword, pattern in _rows(SENTENCES)]
    names = [(label, keyword, pattern.replace("{v}", VERSION)) for label, keyword, pattern in _rows(NAMES)]
    rules += [_signature(label, keyword, f"{GRANTED} {pattern}", GRANT) for label, keyword, pattern in names]
    return rules + [_signature(label, keyword, pattern, NAME) for label, keyword, pattern in names]


def plain_text(text: bytes) -> bytes:
    """The words that rules are matched against, with a space before, between and after them."""
    return _SPACES.sub(b" ", b" " + text.translate(PLAIN) + b" ")


class Scanner:
    """Finds signatures; ``phrases`` maps fixed word sequences to labels that nothing suppresses."""

    def __init__(self, phrases: dict[str, str]):
        self.fixed = [_signature(label, phrase, re.escape(phrase), PHRASE) for phrase, label in phrases.items()]
        self.by_keyword: dict[bytes, list[Signature]] = {}
        for rule in signatures():
            self.by_keyword.setdefault(rule.keyword, []).append(rule)

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, int, int, int]]]:
        """Number of words, and label, priority, first and last word of each detection, in order of place."""
        plain = plain_text(text)
        fixed = [(m.start(), m.end(), r.priority, r.label) for r in self.fixed for m in r.pattern.finditer(plain)]
        rules = [rule for keyword, rules in self.by_keyword.items() if keyword in plain for rule in rules]
        found = [(m.start(), m.end(), r.priority, r.label) for r in rules for m in r.pattern.finditer(plain)]
        detections, at, words = [], 0, -1
        for start, end, priority, label in sorted(fixed + outermost(found)):
            words, at = words + plain.count(b" ", at, start), start
            detections.append((label, priority, words, words + plain.count(b" ", start, end)))
        return plain.count(b" ") - 1, detections


def outermost(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Detections (start, end, priority, label) that lie within no other of the same or a higher priority.

    Of detections at the very same place the one of the highest priority
    stays, and the first of those.  A lower priority never hides a higher one.
    """
    kept, reach = [], {}
    for detection in sorted(found, key=lambda x: (x[0], -x[1], x[2])):
        start, end, priority, _ = detection
        if all(end > reach.get(p, 0) for p in range(priority + 1)):
            kept.append(detection)
            reach[priority] = max(end, reach.get(priority, 0))
    return kept


def with_licenses(docs: DataFrame, phrases: dict[str, str], text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``licenses`` and ``license_score``.

    ``licenses`` lists each detection with its label, its priority and its
    first and last word, counted from 0.  The phrases' detections have priority
    ``PHRASE`` and are all kept; the words of a phrase are given in lower case
    with single spaces.  The score is that of the surest detection, 0 without
    any.  A null or empty text has no words and no licences.  Columns of these
    names are replaced.
    """
    made: list[Scanner] = []

    @F.arrow_udf(f"struct<n_words: long, found: {_KIND}, score: double>")
    def scan(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Scanner(phrases))
        rows = []
        for text in texts.cast(pa.large_binary()):
            n, found = made[0].scan(text.as_py() or b"")
            listed = [dict(zip(("label", "priority", "first_word", "last_word"), one, strict=True)) for one in found]
            rows.append({"n_words": n, "found": listed, "score": max((SURE[one[1]] for one in found), default=0.0)})
        return pa.array(rows, _ARROW)

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "licenses", "license_score")]
    scanned = docs.select(*rest, scan(text_col).alias("_scanned"))
    return scanned.select(
        *rest,
        F.col("_scanned.n_words").alias("n_words"),
        F.col("_scanned.found").alias("licenses"),
        F.col("_scanned.score").alias("license_score"),
    )


_FOUND = pa.struct([("label", pa.string()), ("priority", pa.int32()), ("first_word", pa.int64()), ("last_word", pa.int64())])
_ARROW = pa.struct([("n_words", pa.int64()), ("found", pa.list_(_FOUND)), ("score", pa.float64())])
