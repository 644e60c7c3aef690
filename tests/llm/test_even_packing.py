"""Even packing: every id once, in place, and no padding."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm import even_packing
from encore.llm.tokens import default_tokenizer


def test_windows_are_nearly_equal():
    lengths = np.random.default_rng(1).integers(1, 100, 400).tolist()
    for windows in (1, 2, 7, 50, 400, 500):
        own, fill = even_packing.divide(lengths, windows)
        assert np.bincount(own, lengths, windows).astype(int).tolist() == fill.tolist()
        if windows <= 50:
            assert fill.max() - fill.min() <= 2
    own, fill = even_packing.even_windows(lengths, 100)
    assert fill.max() <= 100 and len(fill) <= 1.1 * sum(lengths) / 100


@pytest.mark.parametrize("group_pieces", [1000, 4])  # with 4, pieces pass through several levels
def test_packing_is_full_and_complete(spark, docs, texts, monkeypatch, group_pieces):
    monkeypatch.setattr(even_packing, "GROUP_PIECES", group_pieces)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    odd = [(None, texts[13]), (None, texts[13]), (2 ** 60 + 1, texts[5]), (2 ** 60 + 1, texts[9])]
    rows = [*texts.items(), *odd]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    got = even_packing.pack_evenly(table, default_tokenizer(), capacity=256).collect()
    pieces = {}
    for r in got:
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.length, r.ids_crc32))
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        found = sorted(pieces[i, len(ids)])
        copies = sum(i == j and text == t for j, t in rows)
        assert sum(n for _, n, _ in found) == copies * len(ids)
        assert {k for s, n, _ in found for k in range(s, s + n)} == set(range(len(ids)))
        assert all(zlib.crc32(np.array(ids[s:s + n], "<u4").tobytes()) == crc for s, n, crc in found)
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    sizes = sorted(sequences.values())
    short = [n for n in sizes if n < 256]
    assert sizes[-1] == 256 and len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)


def test_nothing_to_pack(docs):
    assert even_packing.pack_evenly(docs.where("doc_id < 0"), default_tokenizer()).count() == 0
