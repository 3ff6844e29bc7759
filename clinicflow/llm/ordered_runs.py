"""Running totals within groups of any size, without gathering a group in one task.

Rows are dealt into slices by ranges of their sort key, so a large group covers several
slices.  Each slice reports the totals of its last group, one row a slice; from these every
slice learns what the slices before it hold of its first group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.common import checkpointed, widened

_RUN, _TIE = "_run", "_tie"


def _bounds(run: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end."""
    return np.concatenate([[0], np.flatnonzero(run[1:] != run[:-1]) + 1, [len(run)]])


def _last_runs(batches: Iterable[pa.RecordBatch], xored: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """One row: the last group of a slice, its rows there and their combined columns."""
    run, whole, totals = None, True, np.zeros(1 + len(xored), "int64")
    for batch in batches:
        runs = batch[_RUN].to_numpy()
        if not len(runs):
            continue
        start = _bounds(runs)[-2]
        if start or run != runs[0]:
            whole = whole and not start and run is None
            totals[:] = 0
        run = runs[-1]
        totals[0] += len(runs) - start
        for i, name in enumerate(xored, 1):
            totals[i] ^= np.bitwise_xor.reduce(batch[name].to_numpy()[start:])
    if run is not None:
        row = {"slice": TaskContext.get().partitionId(), "run": int(run), "whole": whole, "totals": totals.tolist()}
        yield pa.RecordBatch.from_pylist([row])


def with_running(rows: DataFrame, group: Sequence[str], order: Sequence[str], xored: Sequence[str] = ()) -> DataFrame:
    """Add place, the row's number in its group from 1, and combine columns over the rows so far.

    xored names bigint columns without nulls; each becomes the exclusive or of its values up
    to and including the row.  rows must come in a repeatable order, as a scan or a checkpoint
    gives; equal sort keys follow it.  The result is sorted and lies in the checkpoint folder.
    """
    keys = [*group, *order, _TIE]
    marked = rows.drop("place").withColumns({_RUN: F.xxhash64(*group), _TIE: F.monotonically_increasing_id()})
    slices = checkpointed(marked.repartitionByRange(*keys).sortWithinPartitions(*keys))
    ends = slices.select(_RUN, *xored).mapInArrow(
        lambda batches: _last_runs(batches, xored), "slice long, run long, whole boolean, totals array<long>"
    )
    before, run, totals = {}, None, np.zeros(1 + len(xored), "int64")
    for end in sorted(ends.collect()):
        before[end["slice"]] = (run, totals.copy())
        if end["run"] != run or not end["whole"]:
            totals[:] = 0
        run = end["run"]
        totals[0] += end["totals"][0]
        totals[1:] ^= np.array(end["totals"][1:], "int64")
    shared = rows.sparkSession.sparkContext.broadcast(before)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, totals = shared.value.get(TaskContext.get().partitionId(), (None, None))
        for batch in batches:
            runs = batch[_RUN].to_numpy()
            if not len(runs):
                continue
            if run != runs[0]:
                totals = np.zeros(1 + len(xored), "int64")
            bounds = _bounds(runs)
            sizes = np.diff(bounds)
            place = np.arange(1, len(runs) + 1) - np.repeat(bounds[:-1], sizes)
            place[: sizes[0]] += totals[0]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            last = [place[-1]]
            for name, total in zip(xored, totals[1:], strict=True):
                sums = np.bitwise_xor.accumulate(batch[name].to_numpy())
                earlier = np.concatenate([[total], sums[bounds[1:-1] - 1]])
                values = sums ^ np.repeat(earlier, sizes)
                columns[name] = pa.array(values)
                last.append(values[-1])
            run, totals = runs[-1], np.array(last, "int64")
            columns["place"] = pa.array(place)
            yield pa.record_batch([columns[name] for name in out.names], out.names)

    out = widened(slices.drop(_RUN, _TIE), "place long")
    return slices.mapInArrow(scan, out)
