"""Sums over all segmentations, for ordinary words and for those too unlikely for a double."""

import numpy as np
import pytest

from leadlake.llm import lattice


def _model():
    model = lattice.read_pieces(lattice.piece_vocabulary())
    scores = np.random.default_rng(4).normal(-10, 2, len(model.scores))
    return model._replace(scores=scores, bytes=np.linspace(-20, -12, 256))


def _by_characters(word, model):
    """The logarithm of a word's probability, one character after the other."""
    text, places = lattice.START + word, {value: i for i, value in enumerate(model.hashes.tolist())}
    sums = [0.0]
    for end in range(1, len(text) + 1):
        ways = []
        for start in range(max(0, end - model.longest), end):
            value = 0
            for character in text[start:end]:
                value = (value * int(lattice._BASE) + ord(character)) % 2**64
            if value in places:
                ways.append(sums[start] + model.scores[places[value]])
            elif end - start == 1:
                ways.append(sums[start] + model.bytes[list(text[start].encode())].sum())
        sums.append(np.logaddexp.reduce(ways))
    return sums[-1]


def test_likely_and_unlikely_words():
    model = _model()
    # Made up for the test: long words, and characters that are no piece.
    words = ["", "nation", "internationally", "x" * 400, "\U0001f9ff" * 30, "a\U0001f9ffb", "b" * 45, "nation" * 60]
    expected = [_by_characters(word, model) for word in words]
    assert min(expected) < -750
    assert lattice.word_log_probabilities(words, [model, model]).T == pytest.approx(np.array([expected, expected]))
    for word in words:
        # The expected number of pieces is how fast the logarithm grows with the scores of all pieces.
        total = lattice.expected_pieces([word], model)
        step = 1e-4
        scaled = model._replace(scores=model.scores + step, bytes=model.bytes)
        slope = (lattice.word_log_probabilities([word], [scaled]) - lattice.word_log_probabilities([word], [model]))[0, 0] / step
        assert total[:-256].sum() == pytest.approx(slope, rel=1e-2, abs=1e-3)


def test_ordinary_words_are_summed_without_logarithms(monkeypatch):
    """Sums of logarithms take several times as long."""
    monkeypatch.setattr(np, "logaddexp", None)
    model = _model()
    assert np.isfinite(lattice.word_log_probabilities(["nation", "word"], [model])).all()
    assert lattice.expected_pieces(["nation", "word"], model).sum() > 0
