"""Runs of repeated words against a brute-force search."""

import numpy as np

from encore.llm.hashing import HASHES
from encore.llm.periodic_runs import Extensions, find_runs, periodic_runs, run_digest


def _brute(words):
    """Every maximal stretch with its smallest period, found by trying all periods."""
    runs = {}
    for q in range(len(words) // 4, 0, -1):
        i = 0
        while i < len(words) - q:
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                runs[i, j + q - i] = q  # smaller periods come later and replace their multiples
            i = j + 1
    return sorted((s, length, q) for (s, length), q in runs.items())


def test_common_extensions():
    text = np.random.default_rng(3).integers(0, 2, 200).astype(np.uint64)
    text[60:120] = text[:60]
    i, j = (x.ravel() for x in np.meshgrid(np.arange(200), np.arange(200)))
    i, j = i[i != j], j[i != j]
    want = []
    for a, b in zip(i, j):
        k = 0
        while max(a, b) + k < 200 and text[a + k] == text[b + k]:
            k += 1
        want.append(k)
    assert Extensions(text).common(i, j).tolist() == want


def test_runs_match_brute_force():
    rng = np.random.default_rng(5)
    texts = [[b"%d" % w for w in rng.integers(0, 2 + n % 3, n)] for n in range(60)]
    for n in range(40):
        unit = [b"%d" % w for w in rng.integers(0, 9, 1 + n % 11)]
        texts.append(texts[n] + unit * 7 + unit[:n % 3] + texts[n + 1])
    texts += [[b"a"] * 500, [b"x", b"y"] * 300, []]
    got = find_runs([HASHES.of(t) for t in texts])
    for t, runs in zip(texts, got):
        assert [tuple(r) for r in runs.tolist()] == _brute(t)


def test_documents_lose_their_repetitions(spark, docs, texts):
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    for i, t in texts.items():
        words = (t or "").encode().split()
        runs = _brute(words)
        gone = {k for s, length, q in runs for k in range(s + q, s + length)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].text.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
    # Made-up rows: a null and a large id, and one text that says the same thing five times.
    odd = spark.createDataFrame([(None, "so it goes " * 5), (2 ** 60 + 1, None)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in run_digest(odd).collect()}
    assert got == {None: (1, 0, 15, 3, 5000), 2 ** 60 + 1: (0, None, None, None, None)}
