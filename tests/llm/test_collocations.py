"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from encore.llm import collocations


def _brute(rows, least=10, k=2000):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in found.items()):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (f[p[:i]] * f[p[i:]]), i, f[p[:i]], f[p[i:]]) for i in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("task_words", [500_000, 300])  # with 300, counts of many transducers are summed
def test_collocations_match_brute_force(spark, docs, texts, monkeypatch, task_words):
    monkeypatch.setattr(collocations, "TASK_WORDS", task_words)
    monkeypatch.setattr(collocations, "RANGE_WORDS", 500)
    rng = random.Random(2)
    words = ["The", "of", "new", "york", "city", "été", "x\x00y", "a.b", "so,", "end!\r\n", "en", "fr"]
    rows = [(lang, " ".join(rng.choices(words, [9, 9, 3, 3, 2, 1, 1, 1, 1, 1, 3, 3], k=rng.randint(0, 90)))) for lang in ("en", "fr", None) for _ in range(60)]
    rows += [("en", t) for t in texts.values()] + [("de", None), (None, "new york city\t" * 50)]
    table = spark.createDataFrame([(lang, t, 1) for lang, t in rows], "lang string, text string, n long")
    got = sorted(tuple(r) for r in collocations.top_collocations(table).collect())
    assert got == _brute(rows) and len(got) > 50
    assert collocations.top_collocations(table.where("lang = 'none'")).count() == 0


def test_transducer_sums_and_shares_states():
    words = np.array([1, 2, 3, 0, 4, 2, 3, 0, 1, 2, 3, 0, 4, 2, 3, 5], np.uint64)
    one = collocations.CountTransducer.unpack(collocations.count_phrases(words).pack())
    assert len(one.start) - 1 < len(one.first)  # 1 2 and 4 2 go on alike
    both = collocations.CountTransducer.unite([one, one])
    owner, third, weight = both.phrases()
    got = {(int(both.first[o]), int(both.second[o]), int(t)): int(w) for o, t, w in zip(owner, third, weight)}
    assert got == {(1, 2, 3): 4, (4, 2, 3): 4, (2, 3, 5): 2}
    assert dict(zip(zip(both.first.tolist(), both.second.tolist()), both.count.tolist())) == {(1, 2): 4, (4, 2): 4, (2, 3): 8, (3, 5): 2}
