"""Byte and hash arithmetic on Arrow text columns, and the blocks in which
hashed keys travel to the partition that owns their range."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 18

_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that any bits of the
    result can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(n: int, sign: int = 1) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[sign]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), pow(BASE, sign, 1 << 64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps)
    return _powers[sign][:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a byte array; see :func:`span_hash`."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:stop]``, equal for equal bytes wherever
    they lie."""
    return mix((prefix[stop] - prefix[start]) * powers(len(prefix), -1)[start])


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of at most ``size`` bytes, or one
    longer row: first row, bytes, and the offsets of each row in them.  A null
    has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def pieces(parts: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Smaller record batches, so that less is held at a time."""
    for part in parts:
        for at in range(0, part.num_rows, rows):
            yield part.slice(at, rows)


#: A block: the keys of one run of documents that fall into one range of hashes.
BLOCK_SCHEMA = "fragment int, ids binary, counts binary, keys binary, extra binary"


def ranges(keys: np.ndarray, fragments: int) -> np.ndarray:
    """Which of ``fragments`` equal ranges of the hash space each key is in."""
    place = (keys >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
    return place.astype(np.uint16 if fragments < 65536 else np.int32)


def blocks(ids: np.ndarray, owner: np.ndarray, keys: np.ndarray, fragments: int,
           extra: np.ndarray | None = None, values: np.ndarray | None = None) -> Iterator[dict]:
    """Deal keys (``owner`` is the index of each key's document, ascending) to
    ``fragments`` equal ranges of the hash space.  A row holds the ids of
    documents with such keys, how many each has, and the keys, or the ``values`` that
    belong to them.  ``extra`` travels once, with the range that the first id
    picks."""
    home = int(ids[0]) % fragments
    place = ranges(keys, fragments)
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(fragments + 1))
    for f in range(fragments):
        own = order[cuts[f] : cuts[f + 1]]
        if len(own) or (extra is not None and f == home):
            counts = np.bincount(owner[own], minlength=len(ids))
            yield {"fragment": f, "ids": ids[counts > 0].tobytes(),
                   "counts": counts[counts > 0].astype(np.uint32).tobytes(),
                   "keys": (keys if values is None else values)[own].tobytes(),
                   "extra": extra.tobytes() if extra is not None and f == home else None}


def unblock(table: pa.Table, kind: np.dtype | type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Document ids and keys, or values of another ``kind``, of all blocks of
    one range."""
    ids = [np.repeat(np.frombuffer(i, np.int64), np.frombuffer(c, np.uint32))
           for i, c in zip(table["ids"].to_pylist(), table["counts"].to_pylist(), strict=True)]
    return np.concatenate(ids), np.concatenate([np.frombuffer(k, kind) for k in table["keys"].to_pylist()])


def batches(rows: Iterator[dict], schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Collect rows into record batches of about ``size`` bytes."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += sum(len(v) for v in row.values() if isinstance(v, bytes))
        if total >= size:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


BLOCK_ARROW = pa.schema([("fragment", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()),
                         ("keys", pa.binary()), ("extra", pa.binary())])


_LETTER = np.zeros(256, bool)
_LETTER[ord("a") : ord("z") + 1] = True
_LETTER[128:] = True
_BREAK = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of lower-case texts: start and stop of each, the row it lies in,
    and its sentence, numbered from 0 over all rows.  Words are runs of letters
    a to z and of other characters beyond ASCII; sentences end at ``.``, ``!``,
    ``?`` and line breaks."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # rows touch without a separator
    letter = _LETTER[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1] | edge[1:-1]
    last = letter.copy()
    last[:-1] &= ~letter[1:] | edge[1:-1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    breaks = np.cumsum(_BREAK[data])[start] if len(start) else start
    new = np.ones(len(start), bool)
    new[1:] = (breaks[1:] != breaks[:-1]) | (row[1:] != row[:-1])
    return start, stop, row, np.cumsum(new) - 1
