"""Model card histories with missing, empty, NaN and resumed entries (cards made up here)."""

from __future__ import annotations

import json
import math

from scriptorium.operators import models


def cards(spark):
    a = {"model": "a", "spec": "[1,48,0,1]", "model_type": "recognition", "alphabet_size": 10, "input": [1, 1, 48, 0],
         "hyper_params": {"completed_epochs": 3},
         "accuracy": [[100, 0.5], [200, 0.9], [150, 0.7]],
         "metrics": [[100, {"val_accuracy": 0.5, "loss": None}], [200, {"val_accuracy": 0.9, "loss": None, "cer": 0.1}]]}
    b_text = json.dumps({"model": "b", "spec": "s", "model_type": "segmentation", "alphabet_size": None,
                         "input": [1, 3, 120, 0], "accuracy": [],
                         "metrics": [[5, {"val_accuracy": "NAN", "loss": 1.0}]]}).replace('"NAN"', "NaN")
    c = {"model": "c", "spec": "s", "model_type": "recognition", "input": [1, 1, 48, 0]}
    return spark.createDataFrame([("a", json.dumps(a)), ("b", b_text), ("c", json.dumps(c))], "model string, card string")


def test_summary_uses_last_position_not_highest_step(spark):
    got = {r.model: r for r in models.model_summary(cards(spark)).collect()}
    assert (got["a"].best_accuracy, got["a"].last_accuracy, got["a"].n_points) == (0.9, 0.7, 3)
    assert got["a"].input_shape == "1x1x48x0" and got["a"].completed_epochs == 3
    assert got["b"].best_accuracy is None and got["c"].completed_epochs == 0 and got["c"].n_points == 0


def test_history_keeps_nan_and_null(spark):
    rows = models.read_model_history(cards(spark)).collect()
    b = [r for r in rows if r.model == "b" and r.series == "val_accuracy"][0]
    assert math.isnan(b.value)
    assert any(r.model == "a" and r.series == "loss" and r.value is None for r in rows)


def test_curves_drop_metrics_without_valid_values(spark):
    rows = models.training_curves(cards(spark)).collect()
    assert {(r.model, r.metric) for r in rows} == {("a", "val_accuracy"), ("a", "cer"), ("b", "loss")}


def test_shared_metrics_across_models_with_history(spark):
    rows = models.compare_training_metrics(cards(spark)).collect()
    assert {r.metric for r in rows} == {"val_accuracy", "loss"}
    assert all(r.value is None or not math.isnan(r.value) for r in rows)
