"""Toxicity of passages whose words are all harmless alone."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from orchard.llm.toxicity import PASSAGE, WORDS_AT_ONCE, ToxicityModel, _passages

PLAIN = "garden letter window winter bread silver market bridge singer planet cotton museum ticket pepper".split()
# Made up for the test: a threat in which no word is an insult.
THREAT = "burn your house tonight".split()


def _text(rng: random.Random, toxic: bool) -> str:
    """Every text holds all words of the threat; only in a toxic one do they
    stand together."""
    words = [rng.choice(PLAIN) for _ in range(60)]
    if toxic:
        start = rng.randrange(50)
        words[start:start] = rng.sample(THREAT, len(THREAT))
    else:
        for i, word in enumerate(rng.sample(THREAT, len(THREAT))):
            words.insert(15 * i + rng.randrange(5), word)
    return " ".join(words)


def test_threat_of_common_words_is_found():
    rng = random.Random(5)
    labels = [i % 3 == 0 for i in range(300)]
    model = ToxicityModel([_text(rng, t) for t in labels], [int(t) for t in labels])
    new = [i % 2 == 0 for i in range(100)]
    found = model.score([_text(rng, t) for t in new], {}) >= 0.5
    assert (found == np.array(new)).mean() >= 0.95


def test_passages_equal_plain_means():
    for n in (1, PASSAGE - 1, PASSAGE, PASSAGE + 1, 40):
        values = np.arange(n, dtype=float) ** 2
        size = min(n, PASSAGE)
        assert np.allclose(_passages(values), [values[i : i + size].mean() for i in range(n - size + 1)])


def test_texts_without_words_and_any_company_score_alike():
    rng = random.Random(6)
    labels = [i % 3 == 0 for i in range(90)]
    texts = [_text(rng, t) for t in labels]
    model = ToxicityModel(texts, [int(t) for t in labels])
    mixed = ["", " \n ", "!!!", *texts[:9], texts[0]]
    together = model.score(mixed, {})
    assert np.allclose(together, [model.score([t], {})[0] for t in mixed])
    assert together[0] == together[1] == 0 and together[3] == together[-1]


def test_training_texts_may_lack_words():
    for texts, labels in (([], []), ([""], [1]), (["", " ", "\n"], [0, 1, 1]), (["", "fine day", "bad"], [1, 0, 1]), (["a", "b"], [1, 0])):
        score = ToxicityModel(texts, labels).score(["", "some words", "x"], {})
        assert np.isfinite(score).all() and score[0] == 0


def test_memory_does_not_grow_with_new_words():
    model = ToxicityModel([], [])
    words = [f"{i:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(1 << 16, (1 << 16) + 8 * WORDS_AT_ONCE)]
    peaks = []
    for some in (words[:WORDS_AT_ONCE], words):
        tracemalloc.start()
        for _ in model.margins(some):
            pass
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
