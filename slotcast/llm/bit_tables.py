"""Bit tables of fixed size that mark hashes for later passes over the texts.

A hash that isn't marked is surely not among those given. When a table fills up, more hashes are marked than
were given; its users then do more work, but lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table has 2 to this power bits.
TABLE_BITS = 27
SLICE_BITS = 16


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One packed slice of the bit table for each group of cells; cells come sorted."""
    number, bits = None, np.zeros(1 << SLICE_BITS, bool)

    def flush() -> pa.RecordBatch:
        rows = [] if number is None else [number]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(
            [np.packbits(bits).tobytes() for _ in rows], pa.binary())], ["slice", "bits"])

    for batch in batches:
        slices, cells = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        for own in np.unique(slices):
            if own != number:
                yield flush()
                number = int(own)
                bits[:] = False
            bits[cells[slices == own]] = True
    yield flush()


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """Marks all values of a column of 64-bit hashes; the table reaches the driver in packed slices."""
    cell = F.shiftrightunsigned(column, 64 - TABLE_BITS)
    cells = hashes.select(F.shiftright(cell, SLICE_BITS).cast("int").alias("slice"),
                          cell.bitwiseAND(F.lit((1 << SLICE_BITS) - 1)).cast("int").alias("cell"))
    packed = cells.repartition("slice").sortWithinPartitions("slice").mapInArrow(_bits, "slice int, bits binary")
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    size = 1 << (SLICE_BITS - 3)
    for number, bits in packed.toLocalIterator():
        table[number * size:(number + 1) * size] = np.frombuffer(bits, np.uint8)
    return table


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 1
