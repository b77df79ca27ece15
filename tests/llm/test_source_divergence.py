"""Source divergences equal a direct count of the terms. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shopledger.llm import source_divergence
from shopledger.llm.source_divergence import source_divergences

SCHEMA = "source string, text string, lang string, value int, term string, extra int"


def _direct(rows):
    """The same figures from Python numbers: {(lang, source, part, rank): (item, value)}."""
    docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for source, text, lang, *_ in rows:
        terms = re.findall("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        counts[lang or ""][source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    result = {}
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        p = {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                for i, (value, item) in enumerate(sorted(found, key=lambda x: (x[0], x[1].encode()))[:None if part == "pair" else 200]):
                    result[lang, s, part, i + 1] = item, -value
    return result


def _found(df):
    rows = df.collect()
    found = {(r["lang"], r["source"], r["part"], r["rank"]): (r["item"], r["value"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)] + ["Été", "été", "中文", "𝔘x", "DON'T", "a1b_c"]
    made = [(rng.choice(["s1", "s2", "S3", "é", None]), " ".join(rng.choices(words[:rng.choice([40, 406])], k=rng.randrange(80))), rng.choice(["en", "de", None]), 1, "t", 0)
            for _ in range(300)]
    return made + [("empty", None, "en", 1, "t", 0), ("empty", "", "en", 1, "t", 0), ("only", "123 !?", "fr", 1, "t", 0), ("other", "rare", "fr", 1, "t", 0),
                   ("long", "wab wac " * 40_000, "en", 1, "t", 0)] + made[:5]


def test_equals_direct_count(spark, rows):
    assert _found(source_divergences(spark.createDataFrame(rows, SCHEMA).repartition(5))) == _direct(rows)


def test_held_counts_are_passed_on(spark, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD_COUNTS", 10)
    stripes = source_divergence.Stripes()
    for batch in spark.createDataFrame(rows, SCHEMA).toArrow().to_batches(max_chunksize=20):
        stripes.add(batch)
        assert stripes.full()
        assert sum(b.num_rows for b in stripes.rows()) > 0
    assert not list(stripes.rows())


def test_empty_table(spark):
    assert source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0
