"""Token ids of whole texts, as the tokenizers library gives them."""

from __future__ import annotations

import os
from array import array
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.tables import table_path

#: Distinct pieces of text whose ids one worker remembers before it starts afresh.
REMEMBERED_PIECES = 500_000

#: Marks that the vocabulary always parts from a word before them.
MARKS = ".,;:!?*$%&#+-/=)"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table with the schema its files declare."""
    return spark.read.parquet(table_path(source_dir, name))


def row_key() -> Column:
    """Tells the rows of a documents table apart, whatever their doc_id; rows equal in doc_id and text share it."""
    return F.xxhash64("doc_id", "text")


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(dict):
    """Encodes texts with a vocabulary that never joins text across white space.

    Maps each piece between white space to its ids (little-endian unsigned
    32-bit integers), so the library sees a repeated piece once; marks after a
    word are looked up apart from it. Latin words skip the library's normalizer,
    which only lower-cases them; all other pieces pass through the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.model = self.tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(MARKS)
        if word.isalpha() and (word.isascii() or max(word) < "\u0250" and "\u0130" not in word):
            if len(word) < len(piece):
                return self[word] + self[piece[len(word):]]
            lower = word.lower()
            if not lower.isascii():
                lower = self.bytes.pre_tokenize_str(lower)[0][0]
            ids = array("I", [t.id for t in self.model.tokenize(lower)]).tobytes()
        else:
            ids = self._whole(piece)
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        if not text:
            return b""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python, not to the tokenizer
            return self._whole(text)
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@cache
def encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each worker process and vocabulary."""
    return WordEncoder(tokenizer_file)
