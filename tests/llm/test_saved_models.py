import numpy as np
import pytest

from pickwise.llm.rules import RuleEnsemble, fit_rules
from pickwise.llm.saved_models import load_model, save_model
from pickwise.llm.toxicity import ToxicityModel


def test_round_trip_preserves_rule_order_and_precision(spark, tmp_path):
    features = dict(zip("ab", np.random.default_rng(0).random((2, 300))))
    rules = fit_rules(
        features, ((features["a"] > 0.3) & (features["b"] < 0.7)).astype(float)
    )
    save_model(spark, rules, tmp_path)
    loaded = load_model(spark, tmp_path)
    assert (
        rules.weights
        and loaded == rules
        and list(loaded.weights) == list(rules.weights)
    )


@pytest.mark.parametrize("terms", [[], [-(2**63), 2**63 - 1, 7]])
def test_round_trip_preserves_64_bit_term_hashes(spark, tmp_path, terms):
    model = ToxicityModel(np.array(terms, np.int64), np.arange(len(terms) + 1) / 3)
    save_model(spark, model, tmp_path)
    loaded = load_model(spark, tmp_path)
    assert loaded.terms.dtype == np.int64 and loaded.terms.tolist() == terms
    assert loaded.parameters.tolist() == model.parameters.tolist()


def test_loading_missing_model_or_overwriting_existing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, tmp_path)
    save_model(spark, RuleEnsemble(1.0, {}), tmp_path)
    with pytest.raises(FileExistsError):
        save_model(spark, RuleEnsemble(2.0, {}), tmp_path)
    assert load_model(spark, tmp_path) == RuleEnsemble(1.0, {})
