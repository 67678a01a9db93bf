"""Near duplicates against all pairs, on texts made up for the tests."""

import random
import re

import numpy as np
import pytest

import scour.llm.minhash as minhash
from scour.llm.minhash import near_duplicates, permute, shingle_set, signature

DOCS = "doc_id long, text string, component_id string, name string, size int"


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def _components(rows):
    sets = [(i, _shingles(text)) for i, text in rows]
    root = {k: k for k in range(len(sets))}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            if sets[a][1] and 100 * len(sets[a][1] & sets[b][1]) >= 85 * len(sets[a][1] | sets[b][1]):
                root[find(a)] = find(b)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[find(k)] = min(i, least.get(find(k), i))
    return {(i, len(s), least[find(k)]) for k, (i, s) in enumerate(sets)}


def _family(draw, n):
    """Texts that each change a word or two of an earlier one, so that links form chains."""
    texts = [[f"w{draw.randint(0, 500)}" for _ in range(60)]]
    for _ in range(n - 1):
        words = list(draw.choice(texts))
        for _ in range(draw.randint(1, 2)):
            words[draw.randrange(60)] = f"w{draw.randint(0, 500)}"
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("part", [minhash.PART, 500])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(minhash, "PART", part)
    draw = random.Random(2)
    texts = [t for n in (40, 8, 3, 2) for t in _family(draw, n)] + [" ".join(f"u{draw.randint(0, 9)}" for _ in range(draw.randint(1, 9))) for _ in range(150)]
    texts += [None, "", " \t", "One two", "one  TWO", "ÉTÉ one two", "été one two", "a b c", "A B\nC", texts[0], "long " * 9000]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    got = near_duplicates(spark.createDataFrame([(i, t, "clash", None, 1) for i, t in [*rows, rows[3]]], DOCS)).collect()
    assert len(got) == len(rows) + 1
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == _components(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_null_ids_and_no_rows(spark):
    got = near_duplicates(spark.createDataFrame([(None, "a b c d", "", "", 1), (4, "a b c d", "", "", 1), (None, "x", "", "", 1)], DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [(0, 0, True), (0, 4, False), (4, 4, True)]
    assert near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_signatures_agree_as_often_as_sets_are_alike():
    ring = np.arange(1 << 16, dtype=np.uint32)
    assert len(np.unique(permute(ring, 9))) == len(ring)
    a = shingle_set(" ".join(f"w{i}" for i in range(1000)))
    b = shingle_set(" ".join(f"w{i}" for i in range(200, 1200)))
    alike = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert (signature(a, 2000) == signature(b, 2000)).mean() == pytest.approx(alike, abs=0.05)
