"""Token counts against the tokenizers library, with chunks so short that most texts are joined."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from recordfuse.llm import token_counts
from recordfuse.llm.bpe import tokenizer_json
from recordfuse.llm.token_counts import chunked_count, count_tokens

# Invented pieces: contractions, marks that combine, special tokens, runs of spaces and words without an end.
PIECES = ["don't ", "WORD", "é", "́", "12 345", "...", "\n\n", "   ", "<|endoftext|>", "<|start", "中文", "각", "x" * 90, "'s", " the", "Σς", "?!", "\t "]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return request.param


def test_joined_chunks_count_as_the_whole_text(tokenizer):
    library, rng = Tokenizer.from_str(tokenizer_json(tokenizer)), random.Random(11)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 900))) for _ in range(150)]
    texts += ["y" * 5000, " " * 3000, "́" * 2000, "a" + "́" * 1500 + " b c " * 300, "z" * 1500 + " end" * 200, ""]
    for text in texts:
        assert chunked_count(library, text, chunk=700, overlap=200) == len(library.encode(text, add_special_tokens=False).ids)


def test_rows(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK", 2000)
    rows = [(1, "A word.", 5), (1, "A word.", 5), (None, None, 6), (2, "", 7), (3, "Ends here. " * 2500, 8)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), tokenizer).collect()
    library = Tokenizer.from_str(tokenizer_json(tokenizer))
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 2048) for i, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []
