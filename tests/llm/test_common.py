"""Tokens and bounded memories that the operators share."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from rxfield.llm.common import Remembered, text_encoder


def test_ids_equal_the_tokenizer_file_also_for_special_text(spark):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = text_encoder(spark)()
    for text in ["a<|endoftext|> b", "<|endoftext|><|endoftext|>", "it's  <|endoftext|", " é\n\n日本 12", "", "x" * 3000]:
        assert list(encode(text)) == coder.encode(text, add_special_tokens=False).ids


def test_long_strings_are_not_remembered_and_a_full_memory_starts_anew():
    seen = Remembered(len, most=2, longest=3)
    assert [seen[w] for w in ("a", "bb", "long word", "ccc")] == [1, 2, 9, 3]
    assert list(seen) == ["ccc"]
