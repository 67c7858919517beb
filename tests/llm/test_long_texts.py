"""Very long texts take time in proportion to their length, and the answer for
one text does not depend on its neighbours."""

from __future__ import annotations

import time
from collections import Counter
from math import log1p

import numpy as np
import pyarrow as pa
import pytest

from orchard.llm import exact_dedup, language_id, license_scan, personal_data, sampling


def test_a_text_of_sixteen_million_characters_is_cut_in_seconds(spark):
    rows = spark.range(1, 4).selectExpr("id AS doc_id", "repeat('abcdefghi' || char(106 + id DIV 4), 1600000) || if(id = 2, 'x', '') AS text")
    start = time.monotonic()
    got = {r.doc_id: r.keep_id for r in exact_dedup.exact_groups(rows).collect()}
    assert got == {1: 1, 2: 2, 3: 1} and time.monotonic() - start < 120


def test_many_identifiers_in_one_text_take_seconds():
    # Made-up addresses, one of them in disguise.
    text = " ".join(f"user{i}@site.org" for i in range(200_000)) + " jo (at) site.org"
    start = time.monotonic()
    plain = personal_data.plain_spans(text)
    hidden = personal_data.disguised_spans(text, plain)
    assert (len(plain), [text[a:b] for a, _, b in hidden]) == (200_000, ["jo (at) site.org"]) and time.monotonic() - start < 30


def test_trigrams_are_counted_text_by_text():
    texts = ["an", "der", "", None, "The the", "ß!1a", "an"]
    code = lambda b: b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32
    got = language_id.trigram_counts(pa.array(texts))
    for row, text in zip(got, texts):
        letters = [*map(code, (text or "").encode()), 32, 32]
        hashed = Counter(((a << 16 | b << 8 | c) * 2654435761 % 2**32) >> 20 for a, b, c in zip(letters, letters[1:], letters[2:]))
        assert np.allclose(row, [log1p(hashed[i]) for i in range(language_id.BUCKETS)])


def test_a_language_depends_on_the_text_alone():
    model = language_id.CentroidModel(["the cat and the dog", "and then the end", "der hund und der mann", "und dann das ende"], ["en", "en", "de", "de"])
    texts = ["an", "der", "the", "un", "and der", "x"]
    alone = [tuple(x[0] for x in model.predict(pa.array([t]))) for t in texts]
    for order in (range(6), [5, 3, 1, 0, 2, 4], [0, 1, 0, 2, 0, 5] * 40):
        assert list(zip(*model.predict(pa.array([texts[i] for i in order])))) == [alone[i] for i in order]


@pytest.mark.parametrize("rows", [1001, 10**6, 10**10, 10**15])
def test_large_labels_keep_their_share(rows):
    bound = sampling.hash_bound(rows, 1000)
    assert (bound + 2**63) / 2**64 * rows == pytest.approx(1000, rel=1e-3)
    assert sampling.hash_bound(1000, 1000) is None


def test_notices_next_to_each_other_are_both_found(spark):
    texts = ["all rights reserved all rights reserved", "x all rights reserved. All rights reserved, all"]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: [(n.start, n.end) for n in r.notices] for r in got.collect()} == {0: [(0, 3), (3, 6)], 1: [(1, 4), (4, 7)]}
