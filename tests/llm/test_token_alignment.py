"""Token alignment against a merge of both tokenizers' tokens, one at a time."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gaugeline.llm import token_alignment as ta

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id bigint, text string, row string, part int, pairs int, best int"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = ["river", "Pegelstände", "水位が高い", "it's", "x=1;", "\n", "\n\n ", " ", "😀😀", "0x1F", "<|endoftext|>", "naïve", "\t", "</s>"]
    made = ["".join(pick.choice(words) + " " * pick.randrange(2) for _ in range(pick.randrange(400))) for _ in range(40)]
    return [None, "", " ", "a", "a ▁ b", "<0x41>", "x" * 3000, "水" * 900, " " * 500, "a\u0000b", "é ﬁ", *made, made[0]]


def groups(text, a, b):
    """Groups as lists of ids, or None where a tokenizer doesn't spell the text."""
    if not text:
        return None
    values = ta._byte_values()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    spelled = ([bytes(values[c] for c in a.id_to_token(i)) for i in ids[0]],
               [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
    if any(b"".join(s) != (" " + text).encode() for s in spelled):
        return None
    found, own, place, ends = [], ([], []), [0, 0], [0, 0]
    while place[0] < len(ids[0]) or place[1] < len(ids[1]):
        k = 0 if ends[0] <= ends[1] and place[0] < len(ids[0]) else 1
        own[k].append(ids[k][place[k]])
        ends[k] += len(spelled[k][place[k]])
        place[k] += 1
        if ends[0] == ends[1]:
            found.append(own)
            own = ([], [])
    return found


def expected(texts):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    found = [groups(t, a, b) or [] for t in texts]
    links = [Counter((x, y) for own in g for x in own[0] for y in own[1]) for g in found]
    documents = Counter(pair for own in links for pair in own)
    most = Counter()
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    return [(i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), own.total(),
             ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g),
             sum(n for p, n in own.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in own.items()))
            for i, (g, own) in enumerate(zip(found, links))]


@pytest.mark.parametrize(("chunk", "frequent", "wide"), [(50_000, 2_000_000, 4096), (60, 200, 3), (7, 0, 4096)])
def test_alignment_equals_a_plain_merge(spark, monkeypatch, texts, chunk, frequent, wide):
    for name, value in (("CHUNK_CHARS", chunk), ("FREQUENT_PAIRS", frequent), ("WIDE_GROUP", wide)):
        monkeypatch.setattr(ta, name, value)
    docs = spark.createDataFrame([(i, t, "r", 1, 2, 3) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = ta.link_support(ta.align_tokens(docs, *FILES)).orderBy("doc_id").collect()
    want = expected(texts)
    assert sum(w[1] > 0 for w in want) > 30
    assert [tuple(r) for r in got] == want


def test_joining_fragments_is_associative():
    pair = ta.tokenizer_pair(*FILES)
    close = ta._closer(pair)
    text = " one\ntwo Pegelstände\nthree\n\nfour 水位 five\nsix" * 3
    ids = next(pair.encode([text], [text]))
    whole = ta._tokens(pair, ids)
    pick = random.Random(5)
    for _ in range(50):
        cuts = [sorted(pick.choices(range(len(own) + 1), k=3)) for own in ids]
        parts = [ta.Tokens(whole.a[i:j], whole.ends_a[i:j], whole.b[k:m], whole.ends_b[k:m])
                 for i, j, k, m in zip([0, *cuts[0]], [*cuts[0], None], [0, *cuts[1]], [*cuts[1], None])]
        w, x, y, z = (ta.Fragment.of(p, close) for p in parts)
        results = [w.join(x, close).join(y, close).join(z, close), w.join(x, close).join(y.join(z, close), close),
                   w.join(x.join(y, close).join(z, close), close)]
        texts = {(close(r.prefix, r.prefix.ends_a[-1:]) + r.closed).text for r in results}
        assert texts == {close(whole, whole.common_ends()).text}
        assert all(np.array_equal(r.closed.times, results[0].closed.times) for r in results)


def test_empty_table(spark):
    found = ta.link_support(ta.align_tokens(spark.createDataFrame([], SCHEMA), *FILES))
    assert found.where(F.col("n_a") >= 0).collect() == []
