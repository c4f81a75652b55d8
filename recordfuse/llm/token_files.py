"""Token-id files in patched frame-of-reference blocks.

A file set is a Parquet folder in which every row is one page of consecutive documents, so any
storage that Spark reaches can hold it and readers skip what they don't need. A page holds

  part, page         its place: parts ascend by doc_id, and so do the pages of a part
  first_token        ids of all documents of the same part before this page
  n_tokens           ids in the page
  doc_ids, lengths   its documents and how many ids each has
  starts             the index: at which byte of `blocks` each block begins
  blocks             the ids in blocks of 1,024 (the last may be shorter)

A block is: number of ids (uint16), width in bits (uint8), number of exceptions (uint16), smallest id
(uint32), then the positions (uint16) and values (uint32) of the exceptions, then every id less the
smallest one in `width` bits. The width is what nine tenths of the ids need; larger ones are the
exceptions and stand as 0 in the packed bits. All numbers are little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfuse.llm.bpe import encoder, shared_tokenizer, text_batches

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
BLOCK = 1024
SHARE = 0.9
#: Ids after which a page ends; a longer document still stays in one page.
PAGE_TOKENS = 1 << 17
_HEAD = struct.Struct("<HBHI")
_PAGE = "part int, page int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>, starts array<int>, blocks binary"


def pack_block(ids: np.ndarray) -> bytes:
    """One block from up to 1,024 ids (uint32)."""
    least = int(ids.min())
    rest = ids - np.uint32(least)
    width = int(np.partition(rest, k := int(SHARE * (len(rest) - 1)))[k]).bit_length()
    high = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, dtype=np.int64)
    head = _HEAD.pack(len(ids), width, len(high), least) + high.astype("<u2").tobytes() + rest[high].astype("<u4").tobytes()
    rest[high] = 0
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=width or None)
    return head + (np.packbits(bits, bitorder="little").tobytes() if width else b"")


def unpack_block(data: memoryview) -> np.ndarray:
    """The ids (uint32) of the block that `data` begins with."""
    n, width, exceptions, least = _HEAD.unpack_from(data)
    at = _HEAD.size
    high = np.frombuffer(data, "<u2", exceptions, at)
    values = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    at += 6 * exceptions
    ids = np.zeros(n, dtype=np.uint32)
    if width:
        packed = np.frombuffer(data, np.uint8, -(-n * width // 8), at)
        bits = np.zeros((n, 32), dtype=np.uint8)
        bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
        ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(-1).astype(np.uint32)
    ids[high] = values
    return ids + np.uint32(least)


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str = TOKENIZER, folder: str | None = None, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Write the token ids of every whole text, each followed by `end_id`, to a new folder `path` in
    ascending order of `doc_id` (a long; null comes first). A null text is empty. Repeated rows are
    written repeatedly; other columns are not read."""
    shared = shared_tokenizer(documents.sparkSession, tokenizer, folder)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(shared.value), TaskContext.get().partitionId()
        page, before, size = 0, 0, 0
        doc_ids: list[int] = []
        pieces: list[bytes] = []

        def full() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(pieces), dtype="<u4")
            blocks = [pack_block(ids[i : i + BLOCK].astype(np.uint32)) for i in range(0, len(ids), BLOCK)]
            starts = np.cumsum([0, *map(len, blocks[:-1])])
            row = {
                "part": part, "page": page, "first_token": before, "n_tokens": len(ids), "doc_ids": doc_ids[:],
                "lengths": [len(p) // 4 for p in pieces], "starts": starts.tolist(), "blocks": b"".join(blocks),
            }
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], names=list(row))

        for batch in batches:
            for rows, texts in text_batches(batch):
                for row_id, ids in zip(rows.column(0).to_pylist(), own.encode(texts), strict=True):
                    doc_ids.append(row_id)
                    pieces.append(ids + end)
                    size += len(pieces[-1]) // 4
                    if size >= PAGE_TOKENS:
                        yield full()
                        page, before, size = page + 1, before + size, 0
                        doc_ids, pieces = [], []
        if pieces:
            yield full()

    ordered = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pages, _PAGE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document of a folder that `write_token_files` made: its ids as
    little-endian unsigned 32-bit integers and how many ids all documents before it have."""
    stored = spark.read.schema(_PAGE).parquet(path)
    # one number for each part, of which there are as many as there were tasks
    totals = sorted((r.part, r.n) for r in stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before = dict(zip([p for p, _ in totals], np.cumsum([0, *[n for _, n in totals]]).tolist(), strict=False))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, first, doc_ids, lengths, starts = (batch.column(c)[i].as_py() for c in ("part", "first_token", "doc_ids", "lengths", "starts"))
                data = memoryview(batch.column("blocks")[i].as_buffer())
                ids = np.concatenate([unpack_block(data[s:]) for s in starts]).astype("<u4").tobytes()
                ends = np.cumsum([0, *lengths])
                own = [ids[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                yield pa.record_batch(
                    [pa.array(doc_ids, pa.int64()), pa.array(ends[:-1] + first + before[part]), pa.array(lengths, pa.int64()), pa.array(own, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return stored.select("part", "first_token", "doc_ids", "lengths", "starts", "blocks").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
