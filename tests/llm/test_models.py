"""Models, searches, audits and chat operators against brute-force versions or held-out rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import chat, decontamination, fixity, language_model, top_k, toxicity


def test_decontamination(spark, docs, texts):
    words = texts[13].split()
    items = [(1, " ".join(words[100:130])), (2, "never seen words"), (3, None), (None, texts[9])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(docs, benchmark).collect()}
    assert set(got) == set(texts)
    assert (got[13].n_words, got[13].n_hit, got[13].items, got[13].contaminated) == (3000, 30, ["1"], False)
    assert (got[9].n_hit, got[9].items, got[9].contaminated) == (1, [""], True)
    assert {i for i, r in got.items() if r.n_hit} == {9, 13} and got[14].n_words == 0
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts) - 1
    left = {r.doc_id: r.text for r in decontamination.remove_spans(docs, benchmark).collect()}
    assert left[13].split() == words[:100] + words[130:] and left[0] == texts[0] and left[14] is None
    assert not decontamination.find_hits(docs, benchmark.where(F.lit(False))).where("start is not null").count()


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns: 2 and 3 are snapshots of 1, 4 repeats it, 5 differs, 6 has nulls and a repeated row.
    talk = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "bye")]
    rows = [(c, *t) for c, n in ((1, 3), (2, 1), (3, 2), (4, 3)) for t in talk[:n]]
    rows += [(5, 0, "user", "hello"), (6, None, None, "x"), (6, None, None, "x"), (6, 1, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in chat.collapse_snapshots(turns).collect()}
    assert set(got) == {1, 5, 6} and got[1][0] == 3 and got[6][0] == 2
    assert got[5][1] == "<|im_start|>user\nhello<|im_end|>\n"
    assert chat.collapse_snapshots(turns.where(F.lit(False))).count() == 0


def test_language_model_prefers_known_text(spark, tmp_path):
    rng = random.Random(3)
    lines = [" ".join(rng.choice(["the cat sat", "a dog ran", "we all sing"]) for _ in range(20)) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(lines), (60, None), (61, "zzz qqq")], "doc_id long, text string")
    model = language_model.train(docs.where("doc_id < 50"), str(tmp_path))
    got = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    assert all(got[i].score > got[i].base_score for i in range(50, 60))
    assert got[60].n_tokens == 1 and got[61].n_known == 1
    numbers = np.r_[np.arange(model.n_words), -1]
    for before in (0, 5):  # all words and the unknown one share a probability of 1
        assert abs(language_model.token_probabilities(model, numbers, np.full(len(numbers), before)).sum() - 1) < 1e-9
    empty = language_model.train(docs.where("doc_id < 0"), str(tmp_path))
    assert {r.score for r in language_model.score(docs, empty).collect()} == {0.0}


def test_severity_on_held_out_rows(spark):
    # Made-up insults among made-up words.
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("aeioulmnr") for _ in range(5))
    rows = []
    for i in range(400):
        text = [word() for _ in range(30)]
        if i % 4 == 0:
            for _ in range(rng.randint(1, 6)):
                text[rng.randrange(30)] = rng.choice(["blorkface", "gritzhead", "skumpfy"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    rows += [(400, None, None), (401, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.where("doc_id < 300 or toxic is null").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    right = sum(got[i].toxic == (i % 4 == 0) for i in range(300, 400))
    assert right >= 97 and not got[400].toxic and not got[401].toxic
    assert list(model["thresholds"]) == sorted(model["thresholds"])
    assert toxicity.train(docs.drop("toxic"), docs.where("toxic = 0").select("doc_id", "toxic")) is None


def test_severity_does_not_grow_with_length(spark):
    # Made-up words: toxic texts hold eight of the mild insults, every sixth clean text holds one.
    rng = random.Random(9)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(6))
    mild = [word("bdfgkpstz") for _ in range(50)]
    rows = []
    for i in range(400):
        text = [word("aeioulmnr") for _ in range(150)]
        text[50:50] = rng.sample(mild, 8) if i % 4 == 0 else [mild[i // 6 % 50]] if i % 6 == 1 else []
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    clean = [text for _, text, toxic in rows if not toxic]
    long = [(1000, " ".join(clean))] + [(1001 + k, " ".join([*clean[:k], rows[0][1], *clean[k:]])) for k in range(0, 301, 25)]
    got = {r.doc_id: r.toxic for r in toxicity.score(
        docs.drop("toxic").union(spark.createDataFrame(long, "doc_id long, text string")), model).collect()}
    assert all(got[i] == bool(toxic) for i, _, toxic in rows)
    assert not got[1000] and all(got[i] for i, _ in long[1:])


def test_top_k_is_exact(spark, tmp_path):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(300, 16)).round(1).tolist()  # rounded, so that scores tie
    values[7], values[8], values[9] = None, [None] * 16, [float("nan")] * 16
    vectors = (spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<float>")
               .select("vec_id", top_k.quantized("embedding", 1024).alias("v")).where("v is not null"))
    got = top_k.top_k(vectors, vectors.where("vec_id % 30 = 0"), str(tmp_path), k=5).orderBy("query_id", "rank").collect()
    kept = {r.vec_id: np.array(r.v) for r in vectors.collect()}
    want = [(q, rank, i, -s) for q in kept if q % 30 == 0 for rank, (s, i) in enumerate(
        sorted((-int(kept[q] @ v), i) for i, v in kept.items() if i != q)[:5], 1)]
    assert len(kept) == 297 and [tuple(r) for r in got] == want


@pytest.mark.parametrize("shift", [0, 40, -40])  # around zero, and with components of one sign
def test_no_vector_is_lost_between_essential_and_other_terms(shift):
    rng = np.random.default_rng(5)
    weights = 1 / np.arange(1, 33)  # few terms carry most of a score
    vectors = np.floor(20 * rng.normal(size=(600, 32)) * weights) + shift
    for query in vectors[:20]:
        scores = vectors @ query
        for least in (-np.inf, *np.quantile(scores, [0, 0.5, 0.9, 1]), scores.max() + 1):
            rows, found = top_k.search_shard(query, vectors, vectors.max(axis=0), vectors.min(axis=0), least)
            assert rows.tolist() == np.flatnonzero(scores >= least).tolist() and found.tolist() == scores[rows].tolist()


def test_audit_finds_damaged_records(spark):
    rows = [(i, f"http://x/{i}", "p" * (i * 7 % 900)) for i in range(2500)] + [(2500, None, None)]
    bad = [(i, u, "q" + h[1:] if i in (11, 1999) else h) for i, u, h in rows if i != 2500] + [(9000, "new", "new")]
    schema = "page_id long, url string, html string"
    pages, copy = spark.createDataFrame(rows, schema), spark.createDataFrame(bad, schema)
    found = fixity.audit(fixity.archive_records(pages), fixity.archive_records(copy)).collect()
    assert {(r.record, r.status) for r in found} == {(11, "changed"), (1999, "changed"), (2500, "missing"), (9000, "extra")}
    assert fixity.audit(fixity.archive_records(pages), fixity.archive_records(pages)).count() == 0
