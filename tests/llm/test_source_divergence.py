"""Source differences against plain counting in exact integers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from gaugeline.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int, value double, block string"


def differences(rows, least, top):
    uses, total, documents = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").encode().lower().decode())  # A-Z only
        uses[lang, source].update(terms)
        total[lang].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang in total:
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts):
            return {t: 1 + 10**9 * (counts[t] + 5) // (sum(counts[k] for k in kept) + 5 * len(kept)) for t in kept}

        whole, own = shares(total[lang]), {s: shares(c) for (g, s), c in uses.items() if g == lang}
        for source, p in own.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != source)
            terms = sorted((whole[t] - p[t], t.encode()) for t in kept if uses[lang, source][t] and p[t] > whole[t])
            found |= {(lang, source, part, item.decode(), -value, rank) for part, items in (("pair", pairs), ("term", terms[:top]))
                      for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(2)
    words = [f"{a}{b}" for a in ("Fluß", "river", "GAUGE", "水位", "é") for b in "abcdefghij"]
    made = [(i, " ".join(pick.choices(words, weights=range(1, len(words) + 1) if i % 3 else None, k=pick.randrange(60))) + " it's 12-3 x_y",
             pick.choice(["en", "de", None, ""]), pick.choice(["web", "news", "wiki", None, "Été"]), "t", 1, 2.0, "b") for i in range(300)]
    odd = [(None, None, "en", "silent", None, None, None, None), (1, "", "fr", "a", None, None, None, None), (1, "rare", "fr", "b", None, None, None, None),
           (2, "word " * 50_000, "en", "long", None, None, None, None)]
    return [*made, *odd, made[0], made[0]]


@pytest.mark.parametrize(("least", "top", "block"), [(30, 50, 1024), (3, 4, 7), (10_000, 50, 1024)])
def test_differences_equal_plain_counting(spark, monkeypatch, rows, least, top, block):
    monkeypatch.setattr(sd, "BLOCK_TERMS", block)
    monkeypatch.setattr(sd, "HELD_TERMS", 100)
    got = [tuple(r) for r in sd.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top).collect()]
    want = differences(rows, least, top)
    assert len(got) == len(want)
    assert set(got) == want


def test_shares_stay_exact_for_very_large_counts(spark):
    n, total, terms = 3 * 10**15 + 7, 9 * 10**15 + 1, 1234
    row = spark.range(1).selectExpr(f"{n}L AS n", f"{total}L AS total", f"{terms}L AS terms").select(sd._share("n", "total", "terms"))
    assert row.first()[0] == 1 + 10**9 * (n + 5) // (total + 5 * terms)


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
