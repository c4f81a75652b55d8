"""Helpers for tasks that receive rows sorted into groups, and for links found inside one group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_COLUMNS = 4096


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream of batches that is sorted by `keys` (long columns without nulls) into one table
    per key. Only one group and one batch are held at a time."""
    rest: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = [table.column(k).to_numpy() for k in keys]
        changed = np.zeros(len(values[0]), dtype=bool)
        for v in values:
            changed[1:] |= v[1:] != v[:-1]
        if rest:
            changed[0] = any(rest[-1].column(k)[-1].as_py() != v[0] for k, v in zip(keys, values, strict=True))
        at = 0
        for cut in np.flatnonzero(changed).tolist():
            if cut > at:
                rest.append(table.slice(at, cut - at))
            yield pa.concat_tables(rest)
            rest, at = [], cut
        rest.append(table.slice(at))
    if rest:
        yield pa.concat_tables(rest)


def common_counts(members: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """An n x n matrix of how many values two members have in common. `members` says which member
    (0 to n - 1) holds each of `values`; no member holds a value twice."""
    order = np.argsort(values, kind="stable")
    members, values = members[order], values[order]
    first = np.ones(len(values), dtype=bool)
    first[1:] = values[1:] != values[:-1]
    column = np.cumsum(first) - 1
    shared = np.bincount(column) > 1 if len(column) else np.zeros(0, dtype=bool)
    keep = shared[column]
    members, column = members[keep], (np.cumsum(shared) - 1)[column[keep]]
    total = np.zeros((n, n))
    for start in range(0, int(shared.sum()), _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        held = np.zeros((n, min(_COLUMNS, column[high - 1] + 1 - start)), dtype=np.float32)
        held[members[low:high], column[low:high] - start] = 1
        total += held @ held.T
    return total


def forest(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the classes of `labels` (each position's smallest known member) along the links between
    positions `a` and `b`; returns the new labels."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
