"""Spreading documents over shards with a permutation-filled lookup table.

Every shard has its own preference order of the slots of a prime-sized table, given by an offset and a
step that come from its name. The shards take turns, each claiming its next free slot, until the
table is full, so all own the same number of slots to within one. A key's hash picks a slot. When a
shard leaves or joins, most slots keep their owner, so few documents move.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfuse.llm.columns import free_name

#: A prime, about a hundred times the number of shards or more, so that loads differ by under 1 %.
SLOTS = 65_537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """For each slot the position in `shards` of its owner. `slots` is prime; names are distinct."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and at most one for each slot")
    offsets = [xxhash.xxh3_64_intdigest(s, seed=1) % slots for s in shards]
    steps = [xxhash.xxh3_64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    owner = np.full(slots, -1, dtype=np.int32)
    at = list(offsets)
    left = slots
    while True:
        for i, step in enumerate(steps):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step) % slots
            owner[at[i]] = i
            left -= 1
            if not left:
                return owner


def place(documents: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS, name: str = "shard") -> DataFrame:
    """`documents` with a column `name` holding the shard of each row; a column of that name is replaced.

    The shard depends only on the value of `key`, so repeated rows stay together; rows whose key is
    null share one shard. Use a key that is spread out: all rows of one key go to one shard. The
    broadcast table has `slots` rows whatever the size of `documents`.
    """
    owner = fill_table(shards, slots)
    at = free_name([*documents.columns, name], "slot")
    table = documents.sparkSession.createDataFrame([(i, shards[o]) for i, o in enumerate(owner.tolist())], f"`{at}` int, `{name}` string")
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    rest = [c for c in documents.columns if c != name]
    return documents.withColumn(at, slot).select(*rest, at).join(F.broadcast(table), at).select(*rest, name)


def write_shards(documents: DataFrame, shards: Sequence[str], path: str, key: str = "doc_id", name: str = "shard") -> None:
    """Write whole rows to a new folder `path` with a subfolder for each shard, as `place` deals them. Spark sizes
    the files by its advisory partition size, so a large shard gets several and a small one isn't scattered."""
    placed = place(documents, shards, key, name=name)
    placed.hint("rebalance", name).write.partitionBy(name).parquet(path)
