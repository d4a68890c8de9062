"""Test GRU gradients, language ID accuracy on held-out documents, and edge cases."""

from random import Random

import numpy as np
import pytest

from tallyhouse.llm import gru, queries
from tallyhouse.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import create_documents_df, words
from tests.support.compare import assert_rows

# Two synthetic languages that share an alphabet and differ only in character order.
LANGUAGES = {"up": ["abc", "déf", "ghi"], "down": ["cba", "féd", "ihg"]}


def generate_text(language, n_words, seed=0):
    return " ".join(words(Random(seed), n_words, LANGUAGES[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 40, seed), language)
        for language in LANGUAGES
        for seed in range(1, 20)
    ]
    rows += [(None, "up"), ("abc", None), ("123", "digits")]
    return fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), steps=80
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(3, 4, rng))
    )
    symbols = rng.integers(0, 5, (7, 3))
    labels = np.array([2, 0, 1])
    symbols[4:, 1] = gru.PAD

    def loss(trial_weights):
        label_probs = gru.predict_position_probabilities(trial_weights, symbols)[
            labels, :, np.arange(3)
        ].T
        return -np.log(label_probs[symbols != gru.PAD]).mean()

    for name, param, gradient in zip(
        weights._fields, weights, gru.compute_gradients(weights, symbols, labels)
    ):
        delta = 1e-6 * rng.normal(size=param.shape)
        loss_plus, loss_minus = (
            loss(weights._replace(**{name: param + step})) for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_padding_does_not_affect_predictions():
    weights = gru.init_weights(3, 4, np.random.default_rng(1))
    unpadded = gru.predict_position_probabilities(weights, np.array([[1], [2], [3]]))
    padded = gru.predict_position_probabilities(
        weights, np.array([[1], [2], [3], [gru.PAD], [gru.PAD]])
    )
    assert padded[:, :3] == pytest.approx(unpadded)


def test_labels_every_byte_of_mixed_language_text(model):
    first = generate_text("up", 100)
    second = generate_text("down", 100)
    labels = model.label_bytes(first + second)
    boundary = len(first.encode())
    assert len(labels) == len((first + second).encode())
    assert labels[:boundary].count("up") + labels[boundary:].count("down") > 0.97 * len(
        labels
    )


def test_identify_languages_scores_full_text_and_handles_edge_cases(spark, model):
    mixed_text = generate_text("up", 50_000) + generate_text("down", 150_000)
    texts = [
        mixed_text,
        generate_text("up", 3),
        generate_text("up", 3),
        None,
        "",
        "12 + 😀!",
        "漢",
    ]
    docs = create_documents_df(
        spark, [(None, text) for text in texts], "lang_pred", "score", "lang"
    )
    long_row, short_row, duplicate_row, *no_letter_rows, unseen_script_row = (
        identify_languages(docs, model).collect()
    )
    assert (long_row.lang_pred, long_row.score) == (
        "down",
        pytest.approx(0.75, abs=0.02),
    )
    assert short_row == duplicate_row and short_row.lang_pred == "up"
    assert {(row.lang_pred, row.score) for row in no_letter_rows} == {("und", 0)}
    assert unseen_script_row.lang_pred in model.languages == ("down", "up")
    assert_rows(identify_languages(create_documents_df(spark, []), model), [])


def test_empty_training_set_predicts_undetermined(spark):
    untrained_model = fit_language_model(create_documents_df(spark, [], "lang"))
    result = identify_languages(
        create_documents_df(spark, [(1, "text")]), untrained_model
    )
    assert_rows(result.select("lang_pred", "score"), [("und", 0.0)])


def test_accuracy_on_held_out_documents(spark, samples):
    docs = spark.read.parquet(f"{samples}/sf0.01/documents.parquet")
    predictions = queries.document_languages(spark, str(samples / "sf0.01"))
    rows = predictions.filter("held_out").join(docs, "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows) > 0
