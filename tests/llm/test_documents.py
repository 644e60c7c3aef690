"""Document operators against brute-force versions."""

import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import decontamination, language_model, near_duplicates, packing, repeats, sequences, toxicity
from encore.llm.suffix_array import suffix_array
from encore.llm.tokens import default_tokenizer


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def encoded(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_sequences_round_trip(docs, encoded, tmp_path):
    manifest = sequences.write_sequences(docs, str(tmp_path), default_tokenizer(), length=64)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in sequences.read_documents(manifest).collect()}
    start, want = 0, {}
    for i, ids in encoded.items():
        want[i] = (start, len(ids) + 1, _crc([*ids, 1]))
        start += len(ids) + 1
    assert got == want
    file = sequences.SequenceFile(manifest.orderBy("shard").first().path)
    ids, mask = file.sequence(0)
    assert len(ids) == 64 and not ids.flags.owndata and len(mask) == 8


def test_packing_is_gapless_and_tight(docs, encoded):
    rows = packing.pack(packing.cut_documents(docs, default_tokenizer(), capacity=256), capacity=256).toPandas()
    for r in rows.itertuples():
        ids = [*encoded[r.doc_id], 0][r.start:r.start + r.length]
        assert len(ids) == r.length and _crc(ids) == r.ids_crc32 and r.start == 256 * r.piece
    assert rows.groupby("doc_id")["length"].sum().to_dict() == {i: len(ids) + 1 for i, ids in encoded.items()}
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert (s["length"].cumsum() - s["length"] == s["offset"]).all() and s["length"].sum() <= 256
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 256) + 1


@pytest.mark.parametrize("group_pieces", [2000, 4])  # with 4, pieces pass through several levels
def test_packing_keeps_null_and_repeated_ids(spark, texts, encoded, monkeypatch, group_pieces):
    monkeypatch.setattr(packing, "GROUP_PIECES", group_pieces)
    large = 2 ** 60 + 1
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[13]), (large, texts[1]), (large, texts[1]), (large, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = packing.pack(packing.cut_documents(docs, default_tokenizer(), capacity=256), capacity=256).collect()
    want = [(i, k, _crc(ids[k:k + 256])) for (i, _), n in zip(rows, (0, 0, 13, 1, 1, 5))
            for ids in [[*encoded[n], 0]] for k in range(0, len(ids), 256)]
    assert sorted(((r.doc_id, r.start, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)
    end = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 256


def test_crossing_keeps_every_piece_once():
    lengths = np.random.default_rng(1).integers(1, 100, 300).tolist()
    best = packing.evolve(lengths, 100, 3, [])
    assert sorted(p for b in best.bins for p in b) == list(range(300))
    assert all(sum(lengths[p] for p in b) == f <= 100 for b, f in zip(best.bins, best.fill))


def test_near_duplicate_groups(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, 3, 85).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [20, 40, 60, 80])
def test_pairs_at_any_threshold_are_found(spark, percent):
    rows = []
    for pair in range(100):  # two sets of words that share ``percent`` of their union
        words = [f"w{pair}x{k}" for k in range(100)]
        half = percent + (100 - percent) // 2
        rows += [(2 * pair, " ".join(words[:half])), (2 * pair + 1, " ".join(words[:percent] + words[half:]))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1, percent)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 for i, _ in rows}


def test_long_lists_are_joined_across_batches(monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    rows = pd.DataFrame({"posting": [5] * 9 + [6] * 2, "id": range(11),
                         "short": [bytes([i] * 32) for i in [*range(9), 0, 0]]})
    links = pd.concat(near_duplicates._merge_lists(18)(iter([rows[:5], rows[5:7], rows[7:]])))
    assert sorted(zip(links["b"], links["a"])) == [(0, i) for i in range(1, 9)] + [(10, 9)]


def _without_repeats(texts, size):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = {}
    for i, d in data.items():
        for k in range(len(d) - size + 1):
            seen.setdefault(d[k:k + size], []).append((i, k))
    gone = {i: set() for i in data}
    for places in seen.values():
        if len(places) > 1:
            for i, k in places:
                gone[i].update(range(k, k + size))
    return {i: bytes(b for k, b in enumerate(d) if k not in gone[i]) for i, d in data.items()}


@pytest.mark.parametrize("shared", [5000, 1])  # with 1, every anchor counts as crowded
def test_repeated_passages(docs, texts, monkeypatch, shared):
    monkeypatch.setattr(repeats, "SHARED_CONTEXTS", shared)
    want = _without_repeats(texts, 200)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got.values())
    cut = {r.doc_id: r for r in repeats.cut_repeats(docs).collect()}
    assert cut[14].text is None and cut[9].n_chars == -1 and len(cut[0].text) == cut[0].n_chars


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(2)
    for n in range(60):
        text = np.r_[rng.integers(1, 4, n), 0]
        assert suffix_array(text).tolist() == sorted(range(n + 1), key=lambda i: text[i:].tolist())


def test_empty_tables(docs, tmp_path):
    none = docs.where(F.lit(False))
    assert packing.pack_documents(none, default_tokenizer()).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    manifest = sequences.write_sequences(none, os.fspath(tmp_path / "none"), default_tokenizer())
    assert sequences.read_documents(manifest).count() == 0


def test_ids_that_are_null_repeated_or_large(spark, texts, tmp_path):
    """Every document operator keeps each row's own id, and tells rows with one id apart."""
    large = 2 ** 60 + 1
    rows = [(None, texts[13]), (None, "x" + texts[13]), (None, "short words"), (large, texts[9]), (large + 1, texts[12]), (5, texts[5]), (5, texts[13][:300])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    ids = sorted((i for i, _ in rows), key=str)

    def found(df):
        return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)

    sizes = lambda pairs: sorted((str(i), n) for i, n in pairs)
    want = _without_repeats(dict(enumerate(t for _, t in rows)), 200)
    assert sizes((r.doc_id, len(r.kept)) for r in repeats.remove_repeats(docs).collect()) == sizes(
        (i, len(want[k])) for k, (i, _) in enumerate(rows))
    assert found(repeats.cut_repeats(docs)) == ids
    assert found(near_duplicates.near_duplicate_groups(docs)) == ids
    assert found(near_duplicates.keep_one_of_each_group(docs)) == ids
    assert found(toxicity.score(docs, None)) == ids
    model = language_model.train(docs, str(tmp_path / "model"))
    assert found(language_model.score(docs, model)) == ids
    manifest = sequences.write_sequences(docs, str(tmp_path / "sequences"), default_tokenizer(), length=64)
    assert found(sequences.read_documents(manifest)) == ids
    benchmark = spark.createDataFrame([(1, texts[9])], "item_id long, text string")
    assert found(decontamination.drop_contaminated(docs, benchmark)) == sorted((i for i in ids if i != large), key=str)
    # Made-up labels: the words "short words" stand for an insult.
    insults = [(100 + k, "short words" if k % 2 else f"kind words {k}") for k in range(40)]
    labelled = docs.union(spark.createDataFrame(insults, docs.schema))
    labels = spark.createDataFrame([(i, i % 2) for i, _ in insults], "doc_id long, toxic int")
    left = {(r.doc_id, r.text) for r in toxicity.drop_toxic(labelled, labels).collect()}
    assert (None, "short words") not in left and (None, texts[13]) in left
