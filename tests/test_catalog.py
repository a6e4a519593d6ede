"""Completeness checks for the manually maintained query documentation and reason texts."""

import re
from pathlib import Path

from lendlens.columns import GOLD_FEATURES
from lendlens.plans.catalog import discover_queries
from lendlens.reasons import REASON_TEXTS


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(
        discover_queries()
    )


def test_every_gold_feature_has_reason_text():
    assert set(REASON_TEXTS) == set(GOLD_FEATURES)
