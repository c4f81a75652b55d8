"""Token counts of whole texts, huge ones in overlapping chunks.

Encoding a huge document at once takes memory many times its size. It is encoded in chunks instead, each of
which repeats the end of the one before it. Where both chunks start a word at the same character, the tokens
of the first chunk up to there and those of the second from there on are the tokens of the whole text:

* the first chunk begins at the start of the text or was itself joined to a right beginning, so its words are
  those of the whole text as far as it can see behind them,
* a tokenizer's pattern reads from left to right, so what follows the start of a word doesn't depend on
  what is before it.

The place must keep clear of the ends of both chunks, by more than a special token or a contraction is long,
and its character must not combine with the one before. If no place will do, both chunks reach further into each other.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from recordfuse.llm.bpe import encoder, shared_tokenizer, text_batches

TOKENIZER = "word_bpe_49k.json"
#: Longer texts (in characters) are encoded in chunks of this length.
CHUNK = 1 << 16
OVERLAP = 1 << 10
#: Characters between a joint and the ends of the chunks.
MARGIN = 64
LIMIT = 2048


def _word_start(chunk: Encoding, at: int) -> int | None:
    """The token that starts a word at a character of the chunk."""
    token = chunk.char_to_token(at)
    if token is None or chunk.token_to_chars(token)[0] != at:
        return None
    return token if not token or chunk.token_to_word(token) != chunk.token_to_word(token - 1) else None


def _joint(text: str, left: Encoding, begin: int, end: int, right: Encoding, start: int) -> tuple[int, int, int] | None:
    """The last common word start of text[begin:end] and a chunk from `start` on: its place, and the token that
    it is in each chunk."""
    for at in range(end - MARGIN, start + MARGIN, -1):
        if unicodedata.category(text[at])[0] == "M" or "ᄀ" <= text[at] <= "ᇿ":  # may join the character before
            continue
        tokens = _word_start(left, at - begin), _word_start(right, at - start)
        if None not in tokens:
            return at, *tokens
    return None


def chunked_count(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """How many tokens the whole text has, from chunks of it."""

    def encoded(start: int, end: int) -> Encoding:
        return tokenizer.encode(text[start:end], add_special_tokens=False)

    begin, end, joined, first, total = 0, min(chunk, len(text)), 0, 0, 0
    left = encoded(begin, end)
    while end < len(text):
        wide, joint = overlap, None
        start = max(joined, end - wide)
        until = min(start + chunk, len(text))
        right = encoded(start, until)
        while (joint := _joint(text, left, begin, end, right, start)) is None and end < len(text):
            wide *= 2
            end = min(end + wide, len(text))
            start, until = max(joined, end - 2 * wide), min(max(until, end + chunk), len(text))
            left, right = encoded(begin, end), encoded(start, until)
        if joint is None:  # the left chunk has grown to the end of the text
            break
        joined, last, following = joint
        total += last - first
        left, begin, end, first = right, start, until, following
    return total + len(left) - first


def count_tokens(
    documents: DataFrame, tokenizer: str = TOKENIZER, folder: str | None = None, limit: int = LIMIT, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) per row: the length of the text in UTF-8, its tokens without added
    special ones, and whether they are more than `limit`.

    A null text is empty and has no tokens. Every row is counted by itself, so repeated rows give repeated
    results; other columns are not read.
    """
    shared = shared_tokenizer(documents.sparkSession, tokenizer, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for part, texts in text_batches(batch):
                short = iter(own.encode([t for t in texts if len(t) <= CHUNK]))
                tokens = [len(next(short)) // 4 if len(t) <= CHUNK else chunked_count(own.tokenizer, t) for t in texts]
                sizes = [len(t.encode("utf-8", "surrogatepass")) for t in texts]
                yield pa.record_batch(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).toDF("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
