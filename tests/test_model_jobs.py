"""Tests for the training, decision, explanation and publishing jobs, using small models and data with a known signal."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from lendlens.models.training import cross_validate
from lendlens.plans.preparation import explanation_sample
from lendlens.plans.scoring import stored_model_scores
from tests.planted import FAST_MODEL_SETTINGS, applicants
from tests.support import make_dataframe

FAST_XGB_SETTINGS = FAST_MODEL_SETTINGS["xgb"]


def test_cross_validation_evaluates_each_applicant_once(spark, planted_gold):
    folds = cross_validate(
        spark.read.parquet(f"{planted_gold}/train"), FAST_XGB_SETTINGS
    ).toPandas()
    assert (list(folds.fold_rows), folds.fold_defaults.sum()) == (
        [600] * 5,
        applicants(3000, seed=1).target.sum(),
    )
    assert folds.mean_auc[0] == pytest.approx(folds.roc_auc.mean())
    assert folds.std_auc[0] == pytest.approx(folds.roc_auc.std(ddof=0))
    assert folds.roc_auc.min() > 0.74


def test_auc_is_null_for_fold_without_defaults(spark):
    applicants_pdf = applicants(40, seed=4).assign(target=np.int32([1, 1] + [0] * 38))
    folds = cross_validate(
        make_dataframe(spark, applicants_pdf), replace(FAST_XGB_SETTINGS, max_rounds=2)
    ).collect()
    assert [row.roc_auc is None for row in folds] == [
        row.fold_defaults == 0 for row in folds
    ]
