"""Near-duplicate groups against a comparison of all pairs.  All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

from squadflow.llm import jaccard
from squadflow.llm.jaccard import near_duplicates


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(texts: list[str | None]) -> list[int]:
    """The smallest position that links of all pairs reach, for each text."""
    sets, lowest = [shingles(t) for t in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 80 * len(one | other) and lowest[i] != lowest[j]:
                low, high = sorted((lowest[i], lowest[j]))
                lowest = [low if x == high else x for x in lowest]
    return lowest


def altered_copies(seed: int) -> list[str | None]:
    """Copies of a few texts that lie around the threshold, and texts that share long passages only."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    originals = [[word() for _ in range(n)] for n in (6, 12, 60, 60, 150)]
    texts = [None, "", " \n\t", "one two", "ONE two", "one two three"]
    for original in originals:
        for _ in range(50):
            copy = list(original)
            for _ in range(pick.randint(0, 1 + len(copy) // 30)):
                copy[pick.randrange(len(copy))] = pick.choice(("x", "y", word()))
            texts.append(" ".join(copy[pick.choice((0, 0, 1, 4)) :] + [word() for _ in range(pick.choice((0, 0, 3)))]))
    passage = originals[4][:70]
    texts += [" ".join([word() for _ in range(40)] + passage) for _ in range(30)]
    pick.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, union_shingles", [(1, jaccard.UNION_SHINGLES), (2, 500)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, seed, union_shingles):
    monkeypatch.setattr(jaccard, "UNION_SHINGLES", union_shingles)  # the small one splits groups into parts
    texts = altered_copies(seed)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    want = components(texts)
    assert len(set(want)) > 50
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(shingles(text)), want[i]) for i, text in enumerate(texts)
    }
