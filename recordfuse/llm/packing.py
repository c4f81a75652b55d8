"""Packing tokenized documents into training sequences of one fixed length.

A document is its token ids and one end id. Documents longer than a sequence are first cut into full
windows. The rests are packed by best fit decreasing: longest first, each into the open sequence
with the least room that still holds it. A segment tree over the possible amounts of room finds
that sequence. Every task packs its own documents, a few thousand rests at a time, so no rows move
and memory is bounded; each lot leaves at most a few sequences partly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from recordfuse.llm.bpe import encoder, shared_tokenizer, text_batches

LENGTH = 1024
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
#: Rests packed together by a task.
LOT = 16_384
#: Rows that a task hands over at once.
ROWS = 2048


class RoomTree:
    """Open sequences by the room they have left, from 1 to `most`."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]
        self.used = [False] * (2 * self.leaves)

    def _mark(self, room: int) -> None:
        at = room + self.leaves
        self.used[at] = bool(self.open[room])
        while at > 1:
            at //= 2
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def add(self, room: int, sequence: int) -> None:
        if room:
            self.open[room].append(sequence)
            if len(self.open[room]) == 1:
                self._mark(room)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room of at least `length`: (room, sequence)."""
        at = length + self.leaves
        while not self.used[at]:
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.used[2 * at] else 2 * at + 1
        room = at - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self._mark(room)
        return room, sequence


def best_fit(lengths: list[int], most: int) -> tuple[list[int], list[int], int]:
    """Sequence and offset of each piece of 1 to `most` tokens, and the number of sequences."""
    tree, count = RoomTree(most), 0
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found, count = (most, count), count + 1
        room, sequences[i] = found
        offsets[i] = most - room
        tree.add(room - lengths[i], sequences[i])
    return sequences, offsets, count


def pack(
    documents: DataFrame,
    tokenizer: str = TOKENIZER,
    folder: str | None = None,
    length: int = LENGTH,
    end_id: int = END_ID,
    doc_id: str = "doc_id",
    text: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, ids).

    Pieces of a sequence_id fill it from offset 0 without gaps and hold at most `length` tokens
    together; what is left is padding. `start` counts the document's tokens before the piece, `ids`
    are little-endian unsigned 32-bit integers and `ids_crc32` is their CRC-32. Without `with_ids`,
    ids is null. A null text is empty and consists of the end id. Every row is packed, repeated
    rows too; other columns are not read. Sequence ids are unique but not consecutive.
    """
    shared = shared_tokenizer(documents.sparkSession, tokenizer, folder)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        following = TaskContext.get().partitionId() << 36
        full: list[tuple] = []
        rests: list[tuple] = []

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True))
            kinds = [id_type, *[pa.int64()] * 6, pa.binary()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal following
            sequences, offsets, count = best_fit([r[2] for r in rests], length)
            placed = [(*r[:5], following + s, o, r[5]) for r, s, o in zip(rests, sequences, offsets, strict=True)]
            following += count
            rests.clear()
            for at in range(0, len(placed), ROWS):
                yield rows(placed[at : at + ROWS])

        for batch in batches:
            id_type = batch.column(0).type
            for part, texts in text_batches(batch):
                for row_id, ids in zip(part.column(0).to_pylist(), own.encode(texts), strict=True):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        piece = ids[4 * start : 4 * (start + length)]
                        row = (row_id, start, len(piece) // 4, zlib.crc32(piece), total)
                        kept = piece if with_ids else None
                        if row[2] == length:
                            full.append((*row, following, 0, kept))
                            following += 1
                        else:
                            rests.append((*row, kept))
                if full:
                    yield rows(full)
                    full.clear()
                if len(rests) >= LOT:
                    yield from packed()
        if rests:
            yield from packed()

    kind = documents.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
    return documents.select(doc_id, text).toDF("doc_id", "text").mapInArrow(run, schema)
