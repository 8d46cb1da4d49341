"""Whole texts as UTF-8 bytes in NumPy: reading them from Arrow columns, cutting and hashing words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

CHUNK = 1 << 17  # bytes hashed at a time, so that working arrays stay in the processor's cache
SLICE = 4 << 20  # bytes of text that one call of an operator's function gets, unless one text is longer

_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z to a-z


def _byte_kinds(separators: list[tuple[int, int]]) -> np.ndarray:
    kept = np.ones(256, bool)
    for first, last in separators:
        kept[first : last + 1] = False
    return kept


#: Bytes of a word. Both kinds keep every byte of non-ASCII letters.
VISIBLE = _byte_kinds([(0x20, 0x20), (0x09, 0x0D)])
ALPHANUMERIC = _byte_kinds([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column end to end, and the offsets of its texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    bytes_ = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return bytes_[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    out = np.full(max(n, 1), np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def word_spans(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kept[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[:-1] & ~(np.concatenate([[False], inside[:-2]]) & ~edge[:-1]))
    return starts, np.flatnonzero(inside[:-1] & ~(inside[1:] & ~edge[1:])) + 1


def words(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, with A-Z as a-z if ``fold``, and for each text the number of words before it (one more at the end)."""
    starts, _ = word_spans(data, offsets, kept)
    hashes = np.zeros(len(starts), np.uint64)
    letters = _FOLD if fold else np.arange(256)
    values = np.where(kept, mixed(letters.astype(np.uint64) + np.uint64(1)), np.uint64(0))
    ends = np.append(starts[1:], len(data))
    power = powers(int((ends - starts).max(initial=1)))
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK, "right")))
        a, b = starts[i], ends[j - 1]
        first = starts[i:j] - a
        place = np.arange(b - a) - np.repeat(first, ends[i:j] - starts[i:j])
        hashes[i:j] = np.add.reduceat(values[data[a:b]] * power[place], first)
        i = j
    return mixed(hashes), np.searchsorted(starts, offsets)


def slices(offsets: np.ndarray, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Cuts texts into runs of about ``size`` bytes; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1))
        yield i, j
        i = j


def annotated(
    df: DataFrame,
    text: str,
    fields: dict[str, T.DataType],
    work: Callable[[], Callable[[np.ndarray, np.ndarray], list]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Rows as the struct ``row`` (columns ``keep``, or all) beside new columns computed from whole texts.

    ``work()`` is called once in each task; what it returns gets the bytes and offsets of some
    texts and gives one list or array per new column. No row leaves its partition.
    """
    keep = df.columns if keep is None else keep
    kept = df.select(*[F.col(f"`{c}`") for c in keep])
    inner = text in keep
    packed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), *([] if inner else [F.col(text).cast("string").alias("text")])
    )
    schema = T.StructType([T.StructField("row", kept.schema), *[T.StructField(n, t) for n, t in fields.items()]])
    place = keep.index(text) if inner else None
    types = [to_arrow_type(t) for t in fields.values()]

    def run(batches):
        function = work()
        for batch in batches:
            rows = batch.column(0)
            data, offsets = utf8(rows.field(place) if inner else batch.column(1))
            for i, j in slices(offsets):
                part = function(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(part, types)]
                yield pa.RecordBatch.from_arrays([rows.slice(i, j - i), *arrays], ["row", *fields])

    return packed.mapInArrow(run, schema)
