"""Test license rules on known notices, and base phrase matching against a naive reference scan."""

import random
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendlens.llm import queries
from lendlens.llm.licenses import (
    Rule,
    LicenseScanner,
    scan_licenses,
    load_standard_rules,
)
from tests.llm.support import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_clutter,
)

RULES = load_standard_rules()
BASE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def unsuppressed_labels(text, rules=RULES):
    return [
        detection.label
        for detection in LicenseScanner(rules).scan(text.encode())[1]
        if not detection.suppressed
    ]


def reference_base_scan(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (position, label)
        for position in range(len(words))
        for phrase, label in BASE_PHRASES.items()
        if tuple(words[position : position + len(phrase)]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


@pytest.mark.parametrize(
    ("notice", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("under the GNU General Public License, version 3.", ["gpl-3.0"]),
        (
            "GNU General Public License v2 or (at your option) any later version",
            ["gpl-2.0-or-later"],
        ),
        ("GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        ("GNU Affero General Public License version 3 or later", ["agpl-3.0"]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["apache-or-mit"]),
        ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa"]),
        ("https://creativecommons.org/licenses/by-nc-nd/4.0/", ["cc-by-nc-nd"]),
        (
            "Creative Commons Attribution-ShareAlike; Alle Rechte vorbehalten",
            ["cc-by-sa", "all-rights-reserved"],
        ),
        (
            "Redistribution and use in source and binary forms,\n * with or without modification, are permitted",
            ["bsd"],
        ),
        ("This is not licensed under the MIT License.", ["-"]),
        ("Er kam mit dem Zug, and they submit license forms.", []),
    ],
)
def test_assigns_most_specific_license_label(notice, labels):
    assert unsuppressed_labels(notice) == labels


def test_keyword_prefilter_has_no_false_negatives():
    @settings(
        max_examples=8,
        deadline=None,
        database=None,
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    @given(st.data())
    def assert_rule_matches(rule, data):
        example = data.draw(
            st.from_regex(
                rule.pattern.replace("[^ ]+", "x").replace(r"\d", "3"), fullmatch=True
            )
        )
        assert unsuppressed_labels(example, [rule]), rule

    assert len(RULES) > 250
    for rule in RULES:
        assert_rule_matches(rule)


def test_priority_and_containment_resolve_overlaps():
    def make_rules(*rule_specs):
        return [
            Rule(pattern, ("b",), pattern, priority) for pattern, priority in rule_specs
        ]

    assert unsuppressed_labels("a b c", make_rules(("b", 5), ("a b c", 5))) == ["a b c"]
    assert unsuppressed_labels("a b c", make_rules(("b", 6), ("a b c", 5))) == ["b"]
    assert unsuppressed_labels("a b c", make_rules(("a b", 5), ("b c", 5))) == [
        "a b",
        "b c",
    ]
    assert unsuppressed_labels("a b c", make_rules(("a (?:b)", 5), ("a b", 5))) == [
        "a (?:b)"
    ]
    assert unsuppressed_labels(
        "a b c d", make_rules(("a b", 7), ("b c", 6), ("c d", 5))
    ) == ["a b", "c d"]


def test_base_phrase_scan_matches_reference_and_preserves_labels(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "MIT",
        "License",
        "license",
        "apache",
        "General public",
        "lesser",
        "é",
        "_",
        "\xa0",
        "2",
    ]
    rows = [
        (
            doc_id,
            "".join(rng.choice(fragments) + rng.choice(" ,\n ") for _ in range(40)),
        )
        for doc_id in range(60)
    ]
    rows += [
        (70, prose(1, 100_000) + " mit license" * 5000),
        (71, "not released under the MIT license"),
        *make_edge_case_rows(),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.license_scan(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        reference_base_scan(*row) for row in rows
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) - {
            "-"
        }
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_overwrites_colliding_columns_and_preserves_others(spark):
    result_df = scan_licenses(
        with_clutter(
            create_documents_df(spark, [(1, "ISC licensed")]),
            "labels",
            "score",
            "detections",
        )
    )
    assert collect_multiset(
        result_df.selectExpr("labels[0] AS label", "score", "doc"), "*"
    ) == {("isc", 0.7, "clutter"): 1}
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
