"""SimHash classes against a comparison of all fingerprints with each other."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gaugeline.llm import fingerprint_classes as fc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, fingerprint string, label int, id string"


def fingerprint(text):
    words = WORD.findall((text or "").encode().lower().decode())  # A-Z only
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints):
    """Smallest index that each fingerprint reaches over links of three bits at most."""
    prints, label = np.array(prints, np.uint64), np.arange(len(prints))
    while True:
        new = np.array([label[np.bitwise_count(prints ^ p) <= 3].min() for p in prints])
        if (new == label).all():
            return label.tolist()
        label = new


def made_up_texts():
    pick = random.Random(4)
    base = [pick.choice(["river", "Stone", "été", "gauge,", "of"]) + str(pick.randrange(50)) for _ in range(900)]
    edited = [" ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(40)]
    return [None, "", " \n\t", "one", "ONE", "one two", "a b c", "x" * 5000, " ".join(base), " ".join(base).upper(), "\n".join(base),
            " ".join(base * 30), *edited, *(" ".join(pick.sample(base, 20)) for _ in range(40))]


@pytest.mark.parametrize("group", [1000, 1])  # at 1, all keys are refined as for very large groups
def test_classes_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(fc, "GROUP", group)
    monkeypatch.setattr(fc, "SLICE_BYTES", 50)
    texts = made_up_texts()
    prints = [fingerprint(t) for t in texts]
    rows = [(i, t, "other", 1, None) for i, t in enumerate(texts)]
    got = fc.fingerprint_classes(spark.createDataFrame([*rows, rows[8], (None, texts[8], None, None, None)], SCHEMA).repartition(3))
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    want = [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, classes(prints)))]
    assert len(set(c for _, _, c in want)) < len(texts) - 20
    assert sorted(map(tuple, got.collect()), key=str) == sorted([*want, want[8], (None, f"{prints[8]:016x}", None)], key=str)


def test_links_of_random_prints_near_each_other():
    pick = random.Random(1)
    centres = [pick.getrandbits(64) for _ in range(20)]
    prints = sorted({c ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(6))) for c in centres for _ in range(30)})
    label = list(range(len(prints)))
    place = {np.uint64(p).view(np.int64).item(): i for i, p in enumerate(prints)}
    for a, b in fc._links(np.zeros(len(prints), int), np.array(prints, np.uint64)):
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    assert len(place) == len(prints)
    assert label == classes(prints)


def test_references_are_far_apart():
    apart = np.bitwise_count(fc.REFERENCES[:, None] ^ fc.REFERENCES)
    assert (apart[~np.eye(64, dtype=bool)] == 32).all()


def test_empty_table(spark):
    assert fc.fingerprint_classes(spark.createDataFrame([], SCHEMA)).collect() == []
