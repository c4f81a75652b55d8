"""Grouping documents whose word n-gram sets are nearly equal (Jaccard similarity join).

Prefix filtering with several matches. All shingles have one global order, rarest first. If two
sets overlap by at least `o` of their shingles, then the first `size - o + level` shingles of each
have at least `level` in common. A longer prefix thus costs more index entries but demands more
matches before a pair is compared. Every document chooses the level with the least estimated cost
from how frequent its own first shingles are; a pair must share as many prefix shingles as the
lower of its two levels asks for.

1. Shingles are counted over all documents in 65,536 hash buckets; the order of the buckets by
   load, then the hash, is the global order.
2. Documents with equal sets are represented by the one with the smallest id.
3. Prefix shingles are grouped. Each shingle held by several documents names its smallest holder
   as its hub, and a document joins the group of each of its hubs, once, with its shared prefix
   shingles. A pair is only looked at in the first group that it has in common. Documents that share all their rare shingles thus meet in one or two groups, not
   once per shingle.
4. Tasks count matches inside a group, and only documents with enough matches go on, with their
   texts, to the exact comparison. Groups of more than `BLOCK` documents are split into blocks,
   and each pair of blocks is a separate unit of work.
5. Tasks return a spanning forest of the links they find, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfuse.llm.groups import common_counts, forest, sorted_groups
from recordfuse.llm.id_filter import only, without
from recordfuse.llm.shingles import distinct, shingles
from recordfuse.operators.graph import component_labels
from recordfuse.session import materialize

WIDTH = 5
PERCENT = 80
#: Documents of a group that one unit of work compares with each other or with as many others.
BLOCK = 256
#: The lowest level of a set of n shingles is MATCHES + n / SIZE_STEP, and it may choose up to twice that:
#: long documents share more rare shingles by chance.
MATCHES, SIZE_STEP = 3, 60
_BUCKETS = 1 << 16
_KEY = ["hub", "low", "high"]


def bucket_loads(documents: DataFrame, width: int, text: str = "text") -> np.ndarray:
    """How many shingles of all documents fall into each of the 65,536 hash buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                hashes = [shingles(t, width) >> np.uint64(48) for t in batch.column(0).slice(at, 256).to_pylist()]
                total += np.bincount(np.concatenate(hashes).astype(np.int64), minlength=_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = documents.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    loads = np.zeros(_BUCKETS, dtype=np.int64)
    for row in counted.collect():
        loads[row.bucket] = row.n
    return loads


def prefix(keys: np.ndarray, rank_load: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """The level a set chooses and its prefix; `keys` are its shingles in the global order."""
    n = len(keys)
    overlap = -(-percent * n // 100)
    lowest = MATCHES + n // SIZE_STEP
    least, most = min(lowest, overlap), min(2 * lowest, overlap)
    seen = np.cumsum(rank_load[(keys[: n - overlap + most] >> np.uint64(48)).astype(np.int64)])
    levels = np.arange(least, most + 1)
    length = n - overlap + levels
    # entries to index, and comparisons of n shingles that remain when `level` matches are needed
    cost = length + n * seen[length - 1] / length / levels**2
    level = int(levels[np.argmin(cost)])
    return level, keys[: n - overlap + level]


def signatures(documents: DataFrame, width: int, percent: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, print, level, prefix) per document; print identifies the whole set."""
    loads = bucket_loads(documents, width, text)
    order = np.argsort(loads, kind="stable")
    rank = np.empty(_BUCKETS, dtype=np.uint64)
    rank[order] = np.arange(_BUCKETS, dtype=np.uint64)
    rank_load = loads[order] / max(1.0, loads.mean())
    low_bits = np.uint64((1 << 48) - 1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, levels, prefixes = [], [], [], []
            for value in batch.column(1):
                h = shingles(value.as_py(), width)
                keys = distinct((rank[(h >> np.uint64(48)).astype(np.int64)] << np.uint64(48)) | (h & low_bits))
                sizes.append(len(keys))
                if len(keys):
                    level, first = prefix(keys, rank_load, percent)
                    prints.append(xxhash.xxh3_128_digest(keys.tobytes()))
                else:
                    level, first = 0, keys
                    prints.append(None)
                levels.append(level)
                prefixes.append(first.view(np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            flat = np.concatenate([np.empty(0, dtype=np.int64), *prefixes])
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(levels, pa.int32()), pa.ListArray.from_arrays(offsets, flat)],
                names=["doc_id", "n_shingles", "print", "level", "prefix"],
            )

    return documents.select(F.col(doc_id).cast("long"), text).mapInArrow(
        sign, "doc_id long, n_shingles long, print binary, level int, prefix array<long>"
    )


def _match(percent: int):
    """Keep the members of each group that share enough prefix shingles with another one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, _KEY):
            group = group.combine_chunks()
            n, size, level, block = group.num_rows, *(group.column(c).to_numpy() for c in ("n_shingles", "level", "block"))
            held = group.column("tokens").combine_chunks()
            lengths = held.value_lengths().to_numpy()
            members, tokens = np.repeat(np.arange(n), lengths), held.flatten().to_numpy()
            found = common_counts(members, tokens, n) >= np.minimum.outer(level, level)
            place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            earlier = place < group.column("at").to_numpy()[members]  # of hubs before this one
            if earlier.any():
                found &= common_counts(members[earlier], tokens[earlier], n) == 0
            found &= 100 * np.minimum.outer(size, size) >= percent * np.maximum.outer(size, size)
            if (block != block[0]).any():
                found &= block[:, None] != block[None, :]
            np.fill_diagonal(found, False)
            kept = np.flatnonzero(found.any(axis=1))
            if len(kept):
                yield group.select([*_KEY, "block", "doc_id"]).take(kept).combine_chunks().to_batches()[0]

    return run


def _verify(width: int, percent: int):
    """A spanning forest of the exact links inside each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, _KEY):
            ids, block = group.column("doc_id").to_numpy(), group.column("block").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, block = ids[order], block[order]
            sets = [distinct(shingles(group.column("text")[int(i)].as_py(), width)) for i in order]
            sizes = np.array([len(s) for s in sets])
            common = common_counts(np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets), len(sets))
            linked = 100 * common >= percent * (np.add.outer(sizes, sizes) - common)
            if (block != block[0]).any():
                linked &= block[:, None] != block[None, :]
            a, b = np.nonzero(np.triu(linked, 1))
            roots = forest(np.arange(len(ids)), a, b)
            moved = np.flatnonzero(roots != np.arange(len(ids)))
            if len(moved):
                yield pa.record_batch([pa.array(ids[moved]), pa.array(ids[roots[moved]])], names=["src", "dst"])

    return run


def _links(documents: DataFrame, unique: DataFrame, width: int, percent: int, doc_id: str, text: str) -> DataFrame:
    entries = unique.select("doc_id", "n_shingles", "level", F.explode("prefix").alias("token"))
    hubs = materialize(
        entries.groupBy("token").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").drop("last")
    )
    # whole tokens: two that look equal would lower the match count, or make a pair seem compared already
    held = F.array_sort(F.collect_list(F.struct("hub", "token")))
    shared = entries.join(hubs, "token").groupBy("doc_id", "n_shingles", "level").agg(held.alias("held"))
    each = shared.select("*", F.posexplode("held").alias("at", "first"))
    # a partner has at least `overlap` shingles and so demands at least as many matches as a set of that size
    overlap = F.ceil(F.col("n_shingles") * percent / 100)
    needed = F.least("level", F.ceil(overlap * percent / 100), MATCHES + F.floor(overlap / SIZE_STEP))
    opens_hub = (F.col("at") == 0) | (F.try_element_at("held", F.greatest("at", F.lit(1))).hub != F.col("first.hub"))
    members = materialize(
        each.where(opens_hub & (F.size("held") - F.col("at") >= needed)).select(
            "doc_id", "n_shingles", "level", F.col("first.hub").alias("hub"), "at", F.col("held.token").alias("tokens")
        )
    )
    large = materialize(members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1)).cast("long")
    keyed = (
        members.join(large, "hub", "left")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("blocks", "other")
    )
    schema = "hub long, low long, high long, block long, doc_id long"
    kept = materialize(keyed.repartition(*_KEY).sortWithinPartitions(*_KEY).mapInArrow(_match(percent), schema))
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    compared = kept.join(only(texts, kept), "doc_id").select(*_KEY, "block", "doc_id", "text")
    return compared.repartition(*_KEY).sortWithinPartitions(*_KEY).mapInArrow(_verify(width, percent), "src long, dst long")


def jaccard_components(
    documents: DataFrame, width: int = WIDTH, percent: int = PERCENT, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of `documents`.

    Two documents are linked when their sets of `width`-word shingles overlap by at least `percent`
    per cent of their union; component_id is the smallest doc_id reachable by links. A text with
    fewer words is one shingle; a null text or one without words has none and links with nothing,
    and neither does a row without an id. A repeated row gives a repeated result row. Other
    columns are not read.
    """
    signed = materialize(signatures(documents, width, percent, doc_id, text))
    with_set = signed.where(F.col("print").isNotNull() & F.col("doc_id").isNotNull())
    classes = materialize(with_set.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    unique = with_set.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    merged = component_labels(_links(documents, unique, width, percent, doc_id, text))
    classes = classes.join(merged, F.col("first_id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "first_id").alias("component_id")
    )
    return signed.select("doc_id", "n_shingles", "print").join(materialize(classes), "print", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The rows of `documents` without near copies: of each group that `jaccard_components` finds,
    the document with the smallest doc_id stays. Rows without an id stay; of rows that share an id,
    one stays."""
    grouped = materialize(jaccard_components(documents, width, percent))
    kept = without(documents, materialize(grouped.where("doc_id <> component_id").select("doc_id")))
    repeated = materialize(grouped.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(documents.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(documents.columns).unionByName(once)
