"""The encoder gives the same ids as the tokenizers library does for whole texts."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm.tokens import default_tokenizer, encoder


# Made-up texts with marks, contractions, special tokens and letters outside ASCII.
@pytest.mark.parametrize("text", [
    "it's. don't, I'll! a.b c--d (x) e=) s't.", "É*** Ω;. İx. ß, ŉ. ǅ: ª, º. b≠ a;\u0338 =\u0338",
    "<|endoftext|>. a<|endoftext|> x/=) 12. x2.", " \t\n", "...", "a\x1cb\x1fc.", "word," * 50])
def test_ids_equal_the_library(text):
    path = default_tokenizer()
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(path).encode(text), "<u4").tolist() == want
