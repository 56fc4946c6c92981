"""Exact removal of long repeated passages with levelled suffix indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import BLOCK_ARROW, BLOCK_SCHEMA, batches, blocks, mix, pieces, prefix_hash, ranges, span_hash, text_slices, unblock
from tidemark.session import stored

LENGTH = 100
#: Bytes by which sampled suffixes are chosen and first compared.
GRAM = 56
SIDE = LENGTH - GRAM
LEVEL_ROWS = 1 << 16

SEEN, OPEN = 1, 2
#: A sampled suffix on its way.  Whole surroundings are removed on the word of
#: their hash, so it travels in full; half of the hash of the start is enough
#: within one range, where equal halves only cost a closer look.
SAMPLE = np.dtype([("context", "<u8"), ("gram", "<u4")])
MARKS = "struct<fragments:binary,marks:binary>"


class LevelledIndex:
    """Sorted arrays of suffix keys whose sizes grow geometrically.

    A new batch is sorted, scanned against each level and becomes a level of
    its own; levels of about equal size merge.  So n keys are merged about
    log n times and a batch meets few levels.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Which keys came before, in earlier batches or in this one."""
        order = np.argsort(keys, kind="stable")
        own = keys[order]
        known = np.zeros(len(own), bool)
        known[1:] = own[1:] == own[:-1]
        for level in self.levels:
            at = np.searchsorted(level, own)
            known |= level[np.minimum(at, len(level) - 1)] == own
        fresh = own[~known]
        if len(fresh):
            self.levels.append(fresh)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            self.levels.append(np.sort(merged, kind="stable"))
        found = np.empty(len(own), bool)
        found[order] = known
        return found

    def scan(self, keys: np.ndarray) -> np.ndarray:
        """Add keys in order, in batches."""
        return np.concatenate([self.add(keys[at : at + LEVEL_ROWS]) for at in range(0, len(keys), LEVEL_ROWS)]
                              or [np.zeros(0, bool)])


class Suffixes:
    """Sampled suffixes of texts: in every 100 bytes of a text, that with the
    smallest hash of its first 56 bytes, the leftmost if equal.  Equal passages
    have their samples at equal places."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.offsets, self.prefix = offsets, prefix_hash(data)
        n = max(len(data) - GRAM + 1, 0)
        places = np.arange(n)
        self.grams = span_hash(self.prefix, places, places + GRAM)
        least = (self.grams >> np.uint64(30) << np.uint64(30)) | places.astype(np.uint64)
        reach = 1
        while 2 * reach <= SIDE + 1:
            least = np.minimum(least[:-reach], least[reach:]) if len(least) > reach else least[:0]
            reach *= 2
        rest = SIDE + 1 - reach
        least = np.minimum(least[: len(least) - rest], least[rest:]) if len(least) > rest else least[:0]
        #: Starts of all 100-byte windows inside a text, and the sample of each.
        ends = np.zeros(len(least) + 1, np.int32)
        np.add.at(ends, np.minimum(offsets[:-1], len(least)), 1)
        np.add.at(ends, np.clip(offsets[1:] - LENGTH + 1, offsets[:-1], len(least)).clip(0, len(least)), -1)
        self.windows = np.flatnonzero(np.cumsum(ends[:-1]) > 0)
        at = (least[self.windows] & np.uint64((1 << 30) - 1)).astype(np.int64)
        new = np.r_[True, at[1:] != at[:-1]][: len(at)]
        self.sample_of = np.cumsum(new) - 1
        self.at = at[new]
        self.row = np.searchsorted(offsets, self.at, "right") - 1

    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """All that a 100-byte window through each sample can touch."""
        return (np.maximum(self.at - SIDE, self.offsets[self.row]),
                np.minimum(self.at + LENGTH, self.offsets[self.row + 1]))

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the first 56 bytes of each sample, which picks its range;
        and what travels there.  Samples have the smallest hashes around, so
        these are mixed again to spread over all ranges."""
        start, stop = self.contexts()
        shape = ((self.at - start) * 128 + stop - self.at).astype(np.uint64)
        grams, samples = mix(self.grams[self.at]), np.empty(len(self.at), SAMPLE)
        samples["context"] = span_hash(self.prefix, start, stop) + mix(shape)
        samples["gram"] = grams.astype(np.uint32)
        return grams, samples

    def window_keys(self, samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows that belong to some samples."""
        chosen = np.zeros(len(self.at), bool)
        chosen[samples] = True
        start = self.windows[chosen[self.sample_of]]
        return start, span_hash(self.prefix, start, start + LENGTH)


def _returned(found: DataFrame) -> DataFrame:
    """The marks of each document: (id, marks), with the ranges that have any
    and their marks, range after range."""
    def gather(table: pa.Table) -> pa.Table:
        owners = [np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()]
        ids = np.concatenate(owners)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
        marks = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint8)
        fragment = np.repeat(np.frombuffer(b"".join(table["extra"].to_pylist()), np.int32), [len(x) for x in owners])
        order = np.lexsort((fragment, ids))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        marks = marks[np.argsort(np.repeat(place, counts), kind="stable")]
        ids, fragment, ends = ids[order], fragment[order], np.r_[0, np.cumsum(counts[order], dtype=np.int64)]
        first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        runs = list(zip(first, np.r_[first[1:], len(ids)], strict=True))
        packed = pa.StructArray.from_arrays([pa.array([fragment[a:b].tobytes() for a, b in runs], pa.binary()),
                                             pa.array([marks[ends[a] : ends[b]].tobytes() for a, b in runs], pa.binary())],
                                            ["fragments", "marks"])
        return pa.table({"id": ids[first], "marks": packed})

    return found.groupBy("fragment").applyInArrow(gather, f"id long, marks {MARKS}")


def _spread(marks: dict | None, keys: np.ndarray, fragments: int) -> np.ndarray:
    """Marks back in the order of the keys they were made for."""
    out = np.zeros(len(keys), np.uint8)
    if marks:
        place = ranges(keys, fragments)
        order = np.argsort(place, kind="stable")
        marked = np.isin(place[order], np.frombuffer(marks["fragments"], np.int32))
        out[order[marked]] = np.frombuffer(marks["marks"], np.uint8)
    return out


def _marks(ids: np.ndarray, marks: np.ndarray, fragment: int, fragments: int) -> pa.Table:
    """Blocks of the marks of documents that have any, dealt by document; ids
    are sorted."""
    own, first, owner = np.unique(ids, return_index=True, return_inverse=True)
    some = np.add.reduceat(marks, first, dtype=np.int64) > 0 if len(ids) else np.zeros(0, bool)
    keep = some[owner]
    if not keep.any():
        return BLOCK_ARROW.empty_table()
    rows = blocks(own, owner[keep], mix(ids[keep].view(np.uint64)), fragments, values=marks[keep])
    return pa.Table.from_pylist([row | {"extra": fragment.to_bytes(4, "little")} for row in rows], BLOCK_ARROW)


def _numbered(rows: DataFrame, partitions: int) -> DataFrame:
    """Rows with ids that no two share, in the order of those they had."""
    order = ["id", "hash", "turn"]
    placed = (rows.withColumn("hash", F.xxhash64("text")).withColumn("turn", F.monotonically_increasing_id())
              .repartitionByRange(partitions, *order).sortWithinPartitions(*order))
    own = F.when(F.col("id").isNotNull(), F.monotonically_increasing_id())
    return stored(placed.select(own.alias("id"), "text", "rest"), "repeats", compression="zstd")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   whole_characters: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller key, or before in the same one;
    overlaps count and strings are judged on the input.  Returns key,
    ``n_bytes``, ``spans`` (start and stop of each removed run) and ``kept``
    (the other bytes).  With ``whole_characters``, a character goes only if all
    of its bytes do, and ``kept`` is valid UTF-8.  A null text is empty.  Rows
    that share a key count as documents of their own, in an order that their
    texts decide; rows without one are left as they are.  Columns in ``keep``
    come along.

    1. Each text gives sampled suffixes.  Those in one range of hashes are
       added, in document order, to a levelled index.  A suffix whose whole
       surroundings came before is settled: all of them go.
    2. Suffixes that came before in other surroundings lie at the edge of a
       repeated passage, or opposite one.  Only there, single windows are
       indexed in the same way.
    """
    spark = docs.sparkSession
    fragments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        F.struct(F.col(key).cast("long").alias("key"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(keep or [])]).alias("rest"))
    if plain.filter("id is not null").groupBy("id").count().filter("count > 1").head(1):
        plain = _numbered(plain, fragments)
    carried = f"rest {plain.schema['rest'].dataType.simpleString()}"

    def sample(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for part in pieces(parts):
                ids = part["id"].to_numpy()
                for first, data, offsets in text_slices(part["text"]):
                    found = Suffixes(data, offsets)
                    if len(found.at):
                        grams, suffixes = found.keys()
                        own = ids[first : first + len(offsets) - 1]
                        yield from blocks(own, found.row, grams, fragments, values=suffixes)
        yield from batches(rows(), BLOCK_ARROW)

    def settle(table: pa.Table) -> pa.Table:
        ids, samples = unblock(table, SAMPLE)
        order = np.argsort(ids, kind="stable")
        ids, samples = ids[order], samples[order]
        seen = LevelledIndex().scan(samples["context"])
        _, which, count = np.unique(samples["gram"][~seen], return_inverse=True, return_counts=True)
        marks = np.full(len(ids), SEEN, np.uint8)
        marks[~seen] = np.where(count[which] > 1, OPEN, 0)
        return _marks(ids, marks, table["fragment"][0].as_py(), fragments)

    marked = _returned(plain.filter("id is not null").select("id", "text").mapInArrow(sample, BLOCK_SCHEMA)
                       .groupBy("fragment").applyInArrow(settle, BLOCK_SCHEMA))

    def cover(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(parts):
            spans, left, marks = [None] * part.num_rows, [None] * part.num_rows, part["marks"]
            for i in np.flatnonzero(marks.is_valid().to_numpy(zero_copy_only=False)):
                (_, data, offsets), = text_slices(part["text"].slice(i, 1))
                found = Suffixes(data, offsets)
                mark = _spread(marks[i].as_py(), found.keys()[0], fragments)
                start, stop = found.contexts()
                spans[i] = np.stack([start, stop], 1)[mark == SEEN].ravel()
                if (mark == OPEN).any():
                    left[i] = np.flatnonzero(mark == OPEN)
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["text"], part["rest"], pa.array(spans, pa.list_(pa.int64())),
                 pa.array(left, pa.list_(pa.int64()))], ["id", "text", "rest", "spans", "open"])

    first = stored(plain.join(marked, "id", "left").mapInArrow(
        cover, f"id long, text string, {carried}, spans array<long>, open array<long>"), "repeats", compression="zstd")
    pending = first.filter("open is not null")

    def edges(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for part in pieces(parts):
                ids, owner, keys, size = [], [], [], 0
                for i, doc in enumerate(part["id"].to_pylist()):
                    (_, data, offsets), = text_slices(part["text"].slice(i, 1))
                    own = Suffixes(data, offsets).window_keys(part["open"][i].values.to_numpy())[1]
                    owner.append(np.full(len(own), len(ids)))
                    ids.append(doc), keys.append(own)
                    size += len(own)
                    if size > 1 << 20 or i == part.num_rows - 1:
                        yield from blocks(np.array(ids, np.int64), np.concatenate(owner), np.concatenate(keys), fragments)
                        ids, owner, keys, size = [], [], [], 0
        yield from batches(rows(), BLOCK_ARROW)

    def repeated(table: pa.Table) -> pa.Table:
        ids, keys = unblock(table)
        order = np.argsort(ids, kind="stable")
        return _marks(ids[order], LevelledIndex().scan(keys[order]).astype(np.uint8), table["fragment"][0].as_py(), fragments)

    windows = _returned(pending.select("id", "text", "open").mapInArrow(edges, BLOCK_SCHEMA).groupBy("fragment").applyInArrow(repeated, BLOCK_SCHEMA))

    def finish(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(parts):
            spans, kept = [], []
            for i in range(part.num_rows):
                raw = part["text"][i].as_buffer().to_pybytes()
                known = part["spans"][i].values
                runs = known.to_numpy().reshape(-1, 2) if known is not None else np.zeros((0, 2), np.int64)
                if part["marks"][i].is_valid:
                    found = Suffixes(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
                    start, keys = found.window_keys(part["open"][i].values.to_numpy())
                    start = start[_spread(part["marks"][i].as_py(), keys, fragments) > 0]
                    runs = np.concatenate([runs, np.stack([start, start + LENGTH], 1)])
                runs = _joined(runs, np.frombuffer(raw, np.uint8), whole_characters)
                at, rest = 0, []
                for a, b in runs:
                    rest.append(raw[at:a])
                    at = b
                kept.append(b"".join([*rest, raw[at:]]))
                spans.append([{"start": a, "stop": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["rest"],
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["id", "rest", "spans", "kept"])

    none = F.lit(None).cast(MARKS).alias("marks")
    columns = ["id", "text", "rest", "spans", "open"]
    ready = first.filter("open is null").select(*columns, none).unionByName(
        pending.join(windows, "id", "left").select(*columns, "marks"))
    done = ready.mapInArrow(finish, f"id long, {carried}, spans array<struct<start:bigint,stop:bigint>>, kept binary")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return done.select(F.col("rest.key").alias(key), (F.octet_length("kept") + removed).alias("n_bytes"), "spans", "kept",
                       *[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(keep or [])])


def _joined(runs: np.ndarray, data: np.ndarray, whole_characters: bool) -> list[tuple[int, int]]:
    """Overlapping and touching runs as one."""
    if not len(runs):
        return []
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, runs[:, 0], 1), np.add.at(change, runs[:, 1], -1)
    gone = np.cumsum(change[:-1]) > 0
    if whole_characters:
        first = np.flatnonzero((data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(np.r_[first, len(data)]))
    edge = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
    return list(zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True))
