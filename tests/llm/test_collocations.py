"""Collocations against counts of all phrases. The texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from squadflow.llm.collocations import collocations


def expected(rows: list[tuple], least: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and b >= f[q[i:j]]}
        for phrase, a in often.items():
            if phrase not in inner:
                parts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((1000 * a * totals[lang] // (left * right), i) for i, (left, right) in enumerate(parts))
                out.add((lang, " ".join(phrase), a, *parts[k], totals[lang], score))
    return out


def test_collocations_match_counts_of_all_phrases(spark):
    pick = random.Random(1)
    fixed = ["new york city", "per se", "a b c d e f g", "Été À"]
    rows = []
    for i in range(300):
        words = [pick.choice(fixed if pick.random() < 0.3 else "abcdefghij") for _ in range(pick.randint(0, 40))]
        text = "".join(word + pick.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for word in words)
        rows.append((i, pick.choice(["en", "fr", None]), text))
    rows += [(900, "en", None), (901, None, ""), (902, "xx", " \t.,"), (903, "en", "the the the the the the the " * 20), rows[5], rows[5]]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = collocations(table, least=12).collect()
    assert {(r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got} == expected(rows, 12)
    for lang in {r.lang for r in got}:
        ranked = sorted((r for r in got if r.lang == lang), key=lambda r: (-r.score, -r.a, r.phrase.encode()))
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    few = collocations(table, least=12, best=3)
    assert sorted(map(tuple, few.collect())) == sorted(tuple(r) for r in got if r["rank"] <= 3)
    assert collocations(table.limit(0)).count() == 0
