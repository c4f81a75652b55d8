"""Encoding against the tokenizers library, token files as an exact round trip, and packing."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordfuse.llm import packing, token_files
from recordfuse.llm.bpe import FragmentEncoder, encode, tokenizer_json
from recordfuse.llm.packing import best_fit, pack
from recordfuse.llm.token_files import pack_block, read_token_files, unpack_block, write_token_files

ALPHABET = "aAbZzéÉ09.,!'\"-_|<>  \n\t\r\x1c\x85\xa0　́ßΣςσ中文🎉İ𝟘²½ʰ×" + "'s't're"


def made_up_texts(n=3000, seed=5):
    """Invented strings of characters that tokenizers treat differently."""
    rng = random.Random(seed)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 60))) for _ in range(n)]
    return [*texts, "a<|endoftext|>b <|startoftext|>'S", "don't WE'LL !'s", "a  b\t\t c\n\n d \n", "word, word. " * 4000, "x" * 5000]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return request.param


def test_encoder_equals_library(tokenizer):
    source, texts = tokenizer_json(tokenizer), made_up_texts()
    own, library = FragmentEncoder(source), Tokenizer.from_str(source)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = own.encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == want
    assert [own.decode(g) for g in got] == [library.decode(w, skip_special_tokens=False) for w in want]


def test_encode_rows(spark, tokenizer):
    df = spark.createDataFrame([(1, "A word.", 5), (1, "A word.", 5), (None, None, 6), (2, "", 7)], "doc_id long, text string, ids int")
    rows = sorted(encode(df, tokenizer).collect(), key=str)
    assert [(r.doc_id, len(r.ids) // 4, r.decoded) for r in rows if r.doc_id != 1] == [(2, 0, ""), (None, 0, "")]
    assert len([r for r in rows if r.doc_id == 1 and len(r.ids) == 12]) == 2


def test_blocks_round_trip():
    rng = np.random.default_rng(2)
    for ids in ([5], [7] * 1024, [0, 2**32 - 1], rng.integers(0, 50_000, 1000), [*rng.integers(100, 120, 900), *[49_000] * 50], rng.integers(0, 2**32, 77)):
        ids = np.array(ids, dtype=np.uint32)
        assert unpack_block(memoryview(pack_block(ids.copy()) + b"rest")).tolist() == ids.tolist()


def test_token_files(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "PAGE_TOKENS", 500)
    rows = list(enumerate(made_up_texts(400)))
    rows += [(None, "no id"), (7, "again"), (9999, None)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, part string").repartition(5)
    write_token_files(df, str(tmp_path / "tokens"), tokenizer)
    got = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()
    library = Tokenizer.from_str(tokenizer_json(tokenizer))
    want = sorted((i or -1, [*library.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows)
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want


def test_empty_tables(spark, tokenizer, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(none, str(tmp_path / "none"), tokenizer)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
    assert pack(none, tokenizer).collect() == [] and encode(none, tokenizer).collect() == []


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(1)
    lengths = [rng.randint(1, 64) for _ in range(700)]
    sequences, offsets, count = best_fit(lengths, 64)
    room, placed = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 64) - lengths[i])
        placed.setdefault(sequences[i], []).append((offsets[i], lengths[i]))
    assert count == len(room) == len(placed)
    assert sorted(room) == sorted(64 - sum(n for _, n in p) for p in placed.values())
    for pieces in placed.values():
        assert [o for o, _ in sorted(pieces)] == np.cumsum([0, *[n for _, n in sorted(pieces)]])[:-1].tolist()


def test_pack_holds_every_id_once(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "LOT", 100)
    rows = [*enumerate(made_up_texts(500)), (None, None), (3, "again")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(3)
    pieces = pack(df, tokenizer, length=128).collect()
    library = Tokenizer.from_str(tokenizer_json(tokenizer))
    whole, filled = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        if p.doc_id != 3:
            whole.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in rows:
        if i != 3:
            ids = [x for _, part, _ in sorted(whole[i]) for x in part]
            assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0] and {n for *_, n in whole[i]} == {len(ids)}
    for parts in filled.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *[n for _, n in sorted(parts)]])[:-1].tolist()
        assert sum(n for _, n in parts) <= 128
    assert sum(p.length for p in pieces) > 0.9 * 128 * len(filled)
