"""HyperMinHash near-duplicates against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopledger.llm import hyperminhash
from shopledger.llm.hyperminhash import band_keys, may_be_similar, near_duplicates, registers

SCHEMA = "doc_id long, text string, node long, sketch string, n int"


def _words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def _shingles(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()


def _components(texts):
    """The smallest doc_id that each one reaches by links of 0.8 or more, from all pairs."""
    sets, group = {i: _shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    found = {0: None, 1: "", 2: " \n\t ", 3: "One", 4: "one", 5: "two words", 6: "Two  WORDS", 7: "é " * 300}
    # Copies of one source with up to a tenth of its words changed: close to the source, less to each other.
    base = _words(rng, 200)
    for i in range(60):
        copy = list(base)
        for at in rng.sample(range(len(copy)), rng.randint(0, 18)):
            copy[at] = f"edit{i}x{at}"
        found[10 + i] = " ".join(copy)
    # A chain in which only neighbours are similar.
    long = _words(rng, 400)
    found |= {100 + i: " ".join(long[10 * i:10 * i + 200]) for i in range(20)}
    for i in range(60):
        found[200 + i] = " ".join(_words(rng, rng.randint(3, 120)))
        found[300 + i] = found[200 + i].upper() if i % 3 else found[200 + i] + " more"
    found[400] = " ".join(_words(rng, 40_000))
    found[401] = found[400] + " end"
    return found


def test_groups_equal_brute_force(spark, texts):
    rows = [(i, t, 1, "x", 2) for i, t in texts.items()]
    found = near_duplicates(spark.createDataFrame([*rows, rows[12], (None, "own text here", 1, "x", 2)], SCHEMA).repartition(3)).collect()
    assert len(found) == len(texts) + 2
    want = _components(texts)
    for r in found:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == want[r["doc_id"]], r
            assert r["kept"] == (r["doc_id"] == r["component_id"])


def _pair(rng, n, similarity):
    """Two sorted sets of n hashes each with about this Jaccard similarity."""
    common = round(2 * n * similarity / (1 + similarity))
    a = rng.integers(0, 1 << 64, 2 * n - common, dtype=np.uint64)
    return np.sort(a[:n]), np.sort(a[n - common:])


@pytest.mark.parametrize("n", [9, 60, 300, 5000])
def test_registers_estimate_similarity(n):
    rng = np.random.default_rng(n)
    pairs = [_pair(rng, n, 0.8) for _ in range(400)]
    sketches = [np.array([registers(s[side]) for s in pairs]) for side in (0, 1)]
    agree = (sketches[0] == sketches[1]).sum(1)
    true = np.mean([len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for a, b in pairs])
    assert abs(agree.mean() / hyperminhash.REGISTERS - true) < 0.01 and agree.std() / hyperminhash.REGISTERS < 0.03
    assert may_be_similar(agree, np.full(400, n), np.full(400, n)).all()
    assert (band_keys(sketches[0]) == band_keys(sketches[1])).any(1).mean() > 0.99
    other = np.array([registers(np.sort(rng.integers(0, 1 << 64, n, dtype=np.uint64))) for _ in range(400)])
    assert not may_be_similar((sketches[0] == other).sum(1), np.full(400, n), np.full(400, n)).any()
    assert (sketches[0] == other).mean() == pytest.approx(hyperminhash._collisions(int(np.log2(n))), rel=0.5, abs=2e-4)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
