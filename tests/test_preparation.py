"""Tests that encoding, median imputation and scaling are fitted on training rows only and applied by column name."""

import numpy as np
import pytest

from lendlens.models.preparation import Preparation
from lendlens.operators.categories import CategoryCodes, encode_labels
from lendlens.sources.tables import create_local_df
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.planted import as_arrays
from tests.support import collect_by_key


def texts(spark, values):
    return create_local_df(spark, enumerate(values), "id int, a string").selectExpr(
        "*", "'same' AS b"
    )


@pytest.mark.parametrize("max_inline", [256, 3], ids=["constant", "joined"])
def test_labels_are_encoded_in_code_point_order_with_unseen_last(spark, max_inline):
    codes = CategoryCodes.learn(texts(spark, EDGE_CASE_STRINGS), ["a", "b"], max_inline)
    labels = sorted({text or "__missing__" for text in EDGE_CASE_STRINGS})
    assert codes.sizes == {"a": len(labels), "b": 1}
    assert ("a" in codes.long_sizes) == (max_inline == 3)

    rows_by_label = collect_by_key(
        encode_labels(texts(spark, [*EDGE_CASE_STRINGS, "new"]), codes, "id").filter(
            "feature = 'a'"
        ),
        "label",
    )
    assert {label: row.code for label, row in rows_by_label.items()} == {
        label: code for code, label in enumerate([*labels, "new"])
    }
    assert [
        (label, row.ordinal_code) for label, row in rows_by_label.items() if row.unseen
    ] == [("new", -1)]


def test_features_are_resolved_by_name_and_missing_columns_are_null(spark):
    preparation = Preparation.learn_codes(
        create_local_df(spark, [(1.0, "x", 2)], "a double, b string, c int")
    )
    df = create_local_df(spark, [(7, "ignored", 5.0)], "c int, other string, a double")
    assert preparation.encode(df).first().feature_values == [5.0, None, 7.0]


def test_imputation_and_scaling_statistics_come_from_fit_subset(training):
    preparation, (values, _) = training.preparation, as_arrays(training.fit)
    values[:, preparation.features.index("never_known")] = 0
    medians = np.nanmedian(values, axis=0)
    imputed = np.where(np.isnan(values), medians, values)
    assert preparation.fills == pytest.approx(medians, rel=1e-12)
    assert preparation.means == pytest.approx(imputed.mean(axis=0), rel=1e-9)
    assert preparation.spreads == pytest.approx(
        np.where(np.ptp(imputed, axis=0), imputed.std(axis=0), 1), rel=1e-9
    )
