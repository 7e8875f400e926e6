"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random
from collections import Counter

from signalgrid.llm.spelling_variants import letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start:] == b[start + 1 :] or (len(a) == len(b) and a[start + 1 :] == b[start + 1 :]))


def test_variants_match_brute_force(spark):
    # Made-up words over few letters, so that many are near each other; some are very long or accented.
    random.seed(2)
    made = ["".join(random.choices("abéß", k=random.randint(3, 8))) for _ in range(900)]
    long = "ab" * 1500
    words = [w for w in made for _ in range(random.choice([1, 4, 5, 7, 36, 37, 200]))] + [long] * 5 + [long + "c"] * 30 + [long[1:]] * 30 + [None, ""]
    words += [w for i, n in enumerate([5, 30, 200, 1001]) for w in ["k" * (9 - i) + "m" * i] * n]
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 6 and c >= 5}
    near = {w: sorted((-n[x], x) for x in n if one_edit(w, x)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n[w] else None for w in n}

    def root(word):
        return root(form[word]) if form[word] else word

    assert any(form[f] for f in form.values() if f)
    expected = sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w])) for w in n)
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(rows).collect())
    assert found == expected
    assert spelling_variants(rows.limit(0)).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Été-ÉTÉ 2x, Übung_B"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, w) for w in ["Été", "ÉtÉ", "x", "Übung", "b"]]
