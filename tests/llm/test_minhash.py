"""Near-duplicate groups against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pixledger.llm import minhash


def compared(texts: list[str | None], width: int = 4, percent: int = 80) -> list[tuple[int, int]]:
    """Set size and smallest linked number of every text, from all pairs of plain shingle sets."""
    sets = []
    for text in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))})
    low = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = low[a], low[b]
                low = [min(x, y) if v in (x, y) else v for v in low]
    return [(len(s), v) for s, v in zip(sets, low)]


def chained_texts() -> list[str | None]:
    """Copies edited a little more each time, so that the ends of a chain have little in common, and texts that share a passage."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    passage, made = [word() for _ in range(60)], []
    for _ in range(12):
        text = [word() for _ in range(rng.choice((6, 40, 150)))]
        for _ in range(rng.randrange(1, 12)):
            made.append(" ".join(text))
            text = [word() if rng.random() < 0.02 else w for w in text]
    made += [" ".join([word() for _ in range(30)] + passage) for _ in range(25)]
    odd = [None, "", " \t\n", "one", "ONE", "one two", "Two one", "a b c d", "a b c d e", "É é", "é é", "x " * 4000, "x " * 3000, "y" * 50_000]
    made += [*odd, *made[:9], *odd]
    rng.shuffle(made)
    return made


@pytest.mark.parametrize("block", [minhash.BLOCK_SHINGLES, 5000, 1])
def test_groups_as_by_comparing_all_pairs(spark, block):
    """Also where groups are taken apart by band and bands are cut into blocks."""
    texts = chained_texts()
    docs = spark.createDataFrame([(k, t, 1, "clash") for k, t in enumerate(texts)], "id long, body string, digest int, key string")
    found = {r.id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs, block_shingles=block).collect()}
    assert found == dict(enumerate(compared(texts)))


def test_missing_and_repeated_keys(spark):
    rows = [(5, "a b c d e"), (5, "f g h i"), (None, "f g h i"), (None, "A b c d e"), (None, "k l m n"), (None, None), (2, "f G h i"), (2, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 2, 5), (5, 1, 2), (None, 1, 2), (None, 2, 5), (None, 1, None), (None, 0, None), (2, 1, 2), (2, 0, 2)], key=str)
    assert minhash.near_duplicates(spark.createDataFrame([], "id long, text string")).count() == 0


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    agree = []
    for _ in range(300):
        shingles = rng.integers(0, 1 << 63, 120, np.uint64)
        a, b = np.sort(shingles[:110]), np.sort(shingles[10:])  # 100 of 120 in both
        agree.append((minhash.band_keys(a) == minhash.band_keys(b)).mean())
    assert abs(np.mean(agree) - (100 / 120) ** minhash.BAND_VALUES) < 0.03
