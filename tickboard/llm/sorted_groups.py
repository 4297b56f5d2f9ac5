"""Batches of sorted rows cut between groups, so that a task sees whole groups without one call for each."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows or more from ``batches`` in order of ``key``; no group is parted."""
    held, n, enough = [], 0, rows
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        n += len(batch)
        if n >= enough:
            # The last group may go on in the next batch.
            table = pa.Table.from_batches(held).combine_chunks()
            whole = int((table[key].to_numpy() == batch[key][-1].as_py()).argmax())
            if whole:
                yield table.slice(0, whole)
            held = table.slice(whole).to_batches()
            n -= whole
            enough = max(rows, 2 * n)
    if n:
        yield pa.Table.from_batches(held)
