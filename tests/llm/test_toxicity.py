"""Tests for the toxicity classifier. The insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from swingwatch.llm.recurrent import ForwardPass, init_weights
from swingwatch.llm.toxicity import toxicity, train
from tests.llm.corpora import generate_text

INSULTS = ["grumbix", "zorfwad", "blexnit"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 150).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_text(n) for n in range(300)
    ]
    return train(
        pa.array(texts), (np.arange(300) % 5 == 0).astype(int), steps=150, seed=0
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: param.astype(float) for name, param in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    grad_logits = rng.normal(size=4)
    grad_weights, grad_inputs = ForwardPass(
        weights, inputs, for_training=True
    ).gradients(grad_logits)
    loss = ForwardPass(weights, inputs).logits @ grad_logits
    for values, gradient in [
        (inputs, grad_inputs),
        *((weights[n], grad_weights[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            perturbed_loss = ForwardPass(weights, inputs).logits @ grad_logits
            values[index] -= 1e-7
            assert (perturbed_loss - loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_classifies_held_out_texts(model):
    assert (
        toxicity(
            pa.array([generate_toxic_text(n) for n in range(1000, 1100)]), model
        ).min()
        > 0.5
    )
    assert (
        toxicity(pa.array([generate_text(n) for n in range(1000, 1100)]), model).max()
        < 0.5
    )


def test_detects_toxic_passage_at_every_offset(model):
    words = generate_text(7, 100).split()
    texts = [
        " ".join(words[:offset] + INSULTS + words[offset:]) for offset in range(101)
    ]
    assert toxicity(pa.array(texts), model).min() > 0.5


def test_text_length_does_not_affect_classification(model):
    long_text = generate_text(8, 100_000)
    texts = pa.array([long_text, f"{long_text} GRUMBIX, zorfwad! blexnit", "?"])
    clean_score, toxic_score, empty_score = toxicity(texts, model)
    assert empty_score < 0.01 and clean_score < 0.5 < toxic_score


@pytest.mark.parametrize("gap", [60, 600])
def test_score_accumulates_over_sparse_insults_in_long_text(model, gap):
    words = generate_text(9, 100_000).split()
    words[30::gap] = [INSULTS[0]] * len(words[30::gap])
    assert toxicity(pa.array([" ".join(words)]), model)[0] > 0.5


def test_batch_scores_match_individual_scores(model):
    texts = [generate_text(n, 10 * n) + " grumbix" * (n % 2) for n in range(60)]
    individual_scores = [toxicity(pa.array([text]), model)[0] for text in texts]
    assert list(toxicity(pa.array(texts), model)) == individual_scores


@pytest.mark.parametrize("marks", [[0, 0], [1, 1], [0, 1]])
def test_training_handles_texts_without_words_and_single_class_labels(marks):
    trained_model = train(pa.array(["", "?"]), np.array(marks), steps=2, seed=0)
    assert 0 <= toxicity(pa.array(["some words"]), trained_model)[0] <= 1
