"""Walk the groups of sorted Arrow batches, one group at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield the rows of each key of batches sorted by ``keys``; memory holds one group and one batch."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k) for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for column in columns:
            if batch.num_rows > 1:
                differs = pc.not_equal(column[1:], column[:-1])
                changed[1:] |= differs.to_numpy(zero_copy_only=False).astype(bool)
        now = tuple(c[0].as_py() for c in columns)
        changed[0] = last is not None and now != last
        cuts = np.flatnonzero(changed).tolist()
        start = 0
        for cut in cuts:
            if cut > start:
                held.append(batch.slice(start, cut - start))
            if held:
                yield pa.Table.from_batches(held)
            held, start = [], cut
        held.append(batch.slice(start))
        last = tuple(c[-1].as_py() for c in columns)
    if held:
        yield pa.Table.from_batches(held)
