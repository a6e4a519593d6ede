"""Licence notice detection using ordered signature rules.

Each text is normalised to lower-case words. A rule runs only if one of its keywords is present, so most texts skip
regex matching entirely. Overlaps are then resolved: a detection is suppressed by any overlapping detection of
higher priority, or by one of equal priority that contains it. The rules are in `license_rules.txt`.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from lendlens.llm.documents import annotate

NO_LICENSE = "-"

_ABBREVIATIONS = {
    "<license>": "licen[cs]e",
    "<v>": "(?:v|v |ver |version )?",
    "<later>": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?later(?: version)?",
    "<gap>": "(?:[^ ]+ ){0,8}?",
    "<spdx>": "spdx license identifier",
    "<under>": "(?:licen[cs]ed|released|distributed|published|available) under (?:the terms of )?(?:the|an?)",
}
# Translation table that lower-cases A to Z and maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_RESULT_SCHEMA = (
    "n_words long, detections array<struct<"
    "start_word: long, end_word: long, label: string, priority: int, base: boolean, suppressed: boolean>>"
)


@dataclass(frozen=True)
class Rule:
    """A word-level regex, applied only to texts containing a keyword. A base rule's label is never suppressed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    base: bool = False

    @cached_property
    def _expression(self) -> re.Pattern:
        return re.compile(f" (?:{self.pattern})(?= )".encode())

    def places(self, padded_text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the [start, end) word offsets of each match. Every word must be surrounded by single spaces."""
        word_offset = byte_offset = 0
        for match in self._expression.finditer(padded_text):
            word_offset += padded_text.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            yield word_offset, word_offset + match[0].count(b" ")


class Detection(NamedTuple):
    """A rule match with zero-based word offsets; the end is exclusive."""

    start_word: int
    end_word: int
    label: str
    priority: int
    base: bool
    suppressed: bool


BASE_RULES = (
    Rule("mit", ("license",), "mit license", 60, base=True),
    Rule("apache", ("license",), "apache license", 60, base=True),
    Rule("gpl", ("license",), "general public license", 60, base=True),
)


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in the format described in `license_rules.txt`."""
    rules, priority = [], 0
    for line in text.splitlines():
        if heading := re.match(r"\[(\d+)\]", line):
            priority = int(heading[1])
        elif line.strip() and not line.startswith("#"):
            label, keywords, pattern = line.strip().split(maxsplit=2)
            pattern = re.sub(r"<\w+>", lambda match: _ABBREVIATIONS[match[0]], pattern)
            rules.append(Rule(label, tuple(keywords.split(",")), pattern, priority))
    return rules


def load_standard_rules() -> list[Rule]:
    """Return the base rules followed by the signature rules bundled with the package."""
    return [
        *BASE_RULES,
        *parse_rules(
            files(__package__).joinpath("license_rules.txt").read_text("utf-8")
        ),
    ]


class LicenseScanner:
    """Applies rules, in their order of precedence, to one text at a time."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._gated = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the text's word count and its detections, sorted by position."""
        normalised = text.translate(_WORD_BYTES)
        words = normalised.split()
        rule_ids = sorted(
            {
                i
                for keyword in self._keywords.intersection(words)
                for i in self._gated[keyword]
            }
        )
        if not rule_ids:
            return len(words), []
        padded_text = re.sub(b"  +", b" ", b" %b " % normalised)
        matches = [
            (self._rules[i], *span)
            for i in rule_ids
            for span in self._rules[i].places(padded_text)
        ]
        return len(words), sorted(_resolve_overlaps(matches))

    def scan_all(self, texts: pa.Array) -> list[tuple]:
        """Scan a batch of texts and return the word counts and detections as two columns."""
        return list(zip(*map(self.scan, texts.to_pylist())))


def _resolve_overlaps(matches: list[tuple[Rule, int, int]]) -> Iterator[Detection]:
    accepted_by_offset: dict[int, list[Detection]] = defaultdict(list)
    for rule, start, end in sorted(
        matches, key=lambda match: (-match[0].priority, match[1] - match[2])
    ):
        suppressed = any(
            other.priority > rule.priority
            or (other.start_word <= start and end <= other.end_word)
            for word_offset in range(start, end)
            for other in accepted_by_offset[word_offset]
        )
        yield (
            detection := Detection(
                start, end, rule.label, rule.priority, rule.base, suppressed
            )
        )
        for word_offset in () if suppressed else range(start, end):
            accepted_by_offset[word_offset].append(detection)


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels in an array of detections."""
    return sort_array(array_distinct(detections["label"]))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add `n_words`, `detections`, `labels` and `score` columns in a single scan without a shuffle.

    `detections` lists all matches and flags the suppressed ones. `labels` comes from the unsuppressed detections
    and all base detections, and `score` is their highest confidence from 0 to 1, or 0 if there are none.

    Each row's full text is scanned independently, so ids may be null or duplicated. Null text is treated as empty
    and has no words. If detections have the same span and priority, the earlier rule takes precedence. Existing
    columns are preserved unless an output column has the same name, and empty input returns no rows.
    """
    scanned = annotate(
        docs,
        LicenseScanner(load_standard_rules() if rules is None else rules).scan_all,
        _RESULT_SCHEMA,
    )
    reported = F.filter(
        "detections",
        lambda d: (d["base"] | ~d["suppressed"]) & (d["label"] != NO_LICENSE),
    )
    return scanned.withColumns(
        {
            "labels": distinct_labels(reported),
            "score": coalesce(array_max(reported["priority"]), lit(0)) / 100,
        }
    )
