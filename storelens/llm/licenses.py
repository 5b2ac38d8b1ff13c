"""Licence detection with ordered signature rules.

A text becomes its words in lower case, one space between them. A rule's
pattern runs only if its keyword is among the words. Where detections overlap,
one that lies within a detection of the same or a higher priority is
suppressed: ``gnu general public license version 3`` is one detection, not
three. Certain phrases are counted at every place regardless.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.license_rules import EXACT, HINTS, NAMED, PHRASES

TAG, FULL, NAME, HINT = range(4)  # priorities, highest first
CERTAINTY = {TAG: 1.0, FULL: 0.9, NAME: 0.7, HINT: 0.4}
PHRASE_CERTAINTY = 0.3

# Words are runs of digits, ASCII letters and anything beyond ASCII.
_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "detections array<struct<label: string, first_word: long, n_words: long>>"
)


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: bytes
    find: re.Pattern


def _whole_words(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())


def rules() -> list[Rule]:
    """All signature rules, highest priority first."""
    found = []
    for priority, table in ((FULL, EXACT), (NAME, NAMED), (HINT, HINTS)):
        for line in table.strip().splitlines():
            label, keyword, pattern = line.split(" | ")
            found.append(Rule(priority, label, keyword.encode(), _whole_words(pattern)))
    labels = dict.fromkeys(rule.label for rule in found if rule.priority in (FULL, NAME))
    tags = [Rule(TAG, x, b"spdx", _whole_words("spdx license identifier " + re.sub("[^a-z0-9]+", " ", x))) for x in labels]
    return tags + found


class LicenseScanner:
    """Finds licences in texts."""

    def __init__(self):
        self.by_keyword: dict[bytes, list[tuple[int, Rule]]] = {}
        for order, rule in enumerate(rules()):
            self.by_keyword.setdefault(rule.keyword, []).append((order, rule))
        self.phrases = [(label, phrase.split()[0].encode(), _whole_words(phrase)) for phrase, label in PHRASES.items()]
        self.keywords = frozenset(self.by_keyword) | {first for _, first, _ in self.phrases}

    def scan(self, text: str | None) -> dict:
        """Word count, phrases and licences of one text."""
        words = (text or "").encode("utf-8").translate(_WORDS).split()
        found = {"n_words": len(words), "n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0, "detections": []}
        present = self.keywords.intersection(words)
        if not present:
            return found
        line = b" ".join(words)
        places = [(m.start(), label) for label, first, find in self.phrases if first in present for m in find.finditer(line)]
        hits = sorted(
            (rule.priority, m.start(), -m.end(), order, rule.label)
            for keyword in present
            for order, rule in self.by_keyword.get(keyword, ())
            for m in rule.find.finditer(line)
        )
        kept = suppress_contained([(priority, start, -end, label) for priority, start, end, _, label in hits])
        base = {label for _, label in places}
        if places:
            starts = [start for start, _ in places]
            found |= {"n_base": len(places), "first_word": line.count(b" ", 0, min(starts)), "last_word": line.count(b" ", 0, max(starts))}
        found["base_labels"] = ",".join(sorted(base))
        found["labels"] = ",".join(sorted(base | {label for *_, label in kept}))
        found["score"] = max([PHRASE_CERTAINTY * bool(base), *(CERTAINTY[priority] for priority, *_ in kept)])
        before, at = 0, 0
        for _, start, end, label in sorted(kept, key=lambda hit: hit[1]):
            before, at = before + line.count(b" ", at, start), start
            found["detections"].append({"label": label, "first_word": before, "n_words": line.count(b" ", start, end) + 1})
        return found


def suppress_contained(hits: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Drops hits ``(priority, start, end, label)`` within one of the same or a higher priority.

    Hits come by priority, then start, then longest first. Of equal intervals the first stays.
    """
    kept, above, level = [], [], []
    for n, (priority, start, end, label) in enumerate(hits):
        if n and hits[n - 1][0] != priority:
            above.append(_reach(level))
            level = []
        inside = any((k := bisect_right(starts, start)) and reach[k - 1] >= end for starts, reach in above)
        if not inside and not (level and level[-1][1] >= end):
            level.append((start, end))
            kept.append((priority, start, end, label))
    return kept


def _reach(level: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts of a level's hits, and how far those up to each start reach."""
    return [start for start, _ in level], list(accumulate((end for _, end in level), max))


def license_scan(text: Column) -> Column:
    """What :class:`LicenseScanner` finds in a text column, as a struct."""
    scanner = LicenseScanner()

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([
            *((name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")),
            ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
            ("detections", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))),
        ])
        return pa.array([scanner.scan(t.as_py()) for t in texts], kind)

    return scan(text)


def find_licenses(docs: DataFrame, text: str = "text", found: str = "licenses") -> DataFrame:
    """``docs`` with a struct column ``found`` (replaced if it exists) for every whole text.

    It holds the number of words, the places and labels of the fixed phrases,
    all labels, a score from 0 (nothing) to 1 (a licence tag) and the detections
    that were not suppressed. Null and empty texts have no words and no labels.
    """
    return docs.withColumn(found, license_scan(F.col(text)))
