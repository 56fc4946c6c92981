"""Removal of word windows that occur more than once, behind a count-min sketch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import BLOCK_ARROW, BLOCK_SCHEMA, batches, blocks, mix, pieces, powers, prefix_hash, span_hash, text_slices, unblock
from tidemark.llm.repeats import MARKS, _marks, _returned, _spread
from tidemark.session import stored

LENGTH = 35
#: Words of the grams that stand for windows in the sketch.
GRAM = 18
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class CountMin:
    """A count-min sketch: each key raises one counter in every row, and the
    least of its counters is never below its count.  Counters stop at 2, which
    is all that telling repeated keys takes."""

    def __init__(self, keys: int, rows: int = 2):
        self.width = 1 << max(4 * keys, 1024).bit_length()
        self.counters = np.zeros((rows, self.width), np.uint8)

    def _cells(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row, counters in enumerate(self.counters):
            yield counters, (mix(keys + np.uint64(row)) & np.uint64(self.width - 1)).astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        for counters, cells in self._cells(keys):
            own, count = np.unique(cells, return_counts=True)
            counters[own] = np.minimum(counters[own] + np.minimum(count, 2), 2)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return np.min([counters[cells] for counters, cells in self._cells(keys)], axis=0)


class Windows:
    """All windows of 35 words that lie within one of some texts.

    A window is represented by one of its 18-word grams, that with the
    smallest hash, the leftmost if equal.  So neighbours mostly share a gram, and
    equal windows have equal ones.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True  # rows touch without a separator
        inside = np.r_[False, ~_SPACE[data], False]
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        stop = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        n = len(start)
        self.row = np.searchsorted(offsets, start, "right") - 1
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(span_hash(prefix_hash(data), start, stop) * powers(n), out=self.prefix[1:])
        places = np.arange(max(n - GRAM + 1, 0))
        self.grams = span_hash(self.prefix, places, places + GRAM)
        least = (self.grams >> np.uint64(30) << np.uint64(30)) | places.astype(np.uint64)
        if n >= LENGTH:
            least = np.lib.stride_tricks.sliding_window_view(least, LENGTH - GRAM + 1).min(axis=1)
            self.start = np.flatnonzero(self.row[: n - LENGTH + 1] == self.row[LENGTH - 1 :])
        else:
            self.start = np.zeros(0, np.int64)
        at = (least[self.start] & np.uint64((1 << 30) - 1)).astype(np.int64)
        new = np.r_[True, at[1:] != at[:-1]][: len(at)]
        self.gram_of = np.cumsum(new) - 1
        self.at = at[new]

    def gram_keys(self) -> np.ndarray:
        """Hashes of the grams that represent windows; as the smallest ones
        around, they are mixed again to spread evenly."""
        return mix(self.grams[self.at])

    def keys(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows that chosen grams represent."""
        start = self.start[grams[self.gram_of]]
        return start, span_hash(self.prefix, start, start + LENGTH)


def _few(keys: np.ndarray) -> np.ndarray:
    """Keys in order, each at most twice: more would not tell more."""
    keys = np.sort(keys)
    keep = np.ones(len(keys), bool)
    keep[2:] = keys[2:] != keys[:-2]
    return keys[keep]


def remove_repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            keep: list[str] | None = None) -> DataFrame:
    """Remove every word covered by a window of 35 words that occurs again.

    Words are runs of characters other than ASCII white space, unchanged.  A
    window counts as repeated if its words also start anywhere else, in the
    same document or another; all its occurrences go, the first one too.
    Windows are judged on the input.  Returns key, ``n_words``, ``spans``
    (first and last word, from 0, of each removed run) and ``kept`` (the other
    words, joined by one space).  A null text has no words.  Rows that share a
    key, or have none, are documents of their own.  Columns in ``keep`` come
    along.

    1. Each run of documents sends the grams that represent its windows to the
       ranges of the hash space they fall in.  There they add up to a
       count-min sketch.  It may take a count for too high, never for too low, so no
       repeated window is missed.
    2. Windows whose gram may be repeated are grouped by their whole hash, and
       those found once stay.
    """
    fragments = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(keep or [])]).alias("rest"))
    if (plain.schema["id"].dataType.simpleString() != "bigint"
            or plain.groupBy("id").count().filter("count > 1 or id is null").head(1)):
        plain = stored(plain.withColumn("id", F.monotonically_increasing_id()), "windows", compression="zstd")

    def represent(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for part in pieces(parts):
                ids = part["id"].to_numpy()
                for first, data, offsets in text_slices(part["text"]):
                    found = Windows(data, offsets)
                    if len(found.at):
                        keys = found.gram_keys()
                        yield from blocks(ids[first : first + len(offsets) - 1], found.row[found.at], keys, fragments,
                                          values=keys.astype(np.uint32))
        yield from batches(rows(), BLOCK_ARROW)

    def estimate(table: pa.Table) -> pa.Table:
        ids, keys = unblock(table, np.uint32)
        sketch = CountMin(len(keys))
        for part in table["keys"].to_pylist():
            sketch.add(np.frombuffer(part, np.uint32).astype(np.uint64))
        order = np.argsort(ids, kind="stable")
        repeated = sketch.counts(keys[order].astype(np.uint64)) > 1
        return _marks(ids[order], repeated.astype(np.uint8), table["fragment"][0].as_py(), fragments)

    estimated = _returned(plain.select("id", "text").mapInArrow(represent, BLOCK_SCHEMA)
                          .groupBy("fragment").applyInArrow(estimate, BLOCK_SCHEMA))
    marked = plain.join(estimated.withColumnRenamed("marks", "grams"), "id", "left")

    def candidates(part: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
        (_, data, offsets), = text_slices(part["text"].slice(i, 1))
        found = Windows(data, offsets)
        return found.keys(_spread(part["grams"][i].as_py(), found.gram_keys(), fragments) > 0)

    def send(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for part in pieces(parts):
                ids, keys, size = [], [], 0
                asked = np.flatnonzero(part["grams"].is_valid().to_numpy(zero_copy_only=False))
                for i in asked:
                    ids.append(part["id"][i].as_py())
                    keys.append(_few(candidates(part, i)[1]))
                    size += len(keys[-1])
                    if size > 1 << 20 or i == asked[-1]:
                        owner = np.repeat(np.arange(len(ids)), [len(k) for k in keys])
                        yield from blocks(np.array(ids, np.int64), owner, np.concatenate(keys), fragments)
                        ids, keys, size = [], [], 0
        yield from batches(rows(), BLOCK_ARROW)

    def count(table: pa.Table) -> pa.Table:
        ids, keys = unblock(table)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        repeated = np.zeros(len(keys), np.uint8)
        repeated[order] = np.r_[False, same] | np.r_[same, False]
        order = np.argsort(ids, kind="stable")
        return _marks(ids[order], repeated[order], table["fragment"][0].as_py(), fragments)

    # Both uses of the marked documents read the same columns, so that Spark
    # shuffles their texts once.
    repeated = _returned(marked.mapInArrow(send, BLOCK_SCHEMA).groupBy("fragment").applyInArrow(count, BLOCK_SCHEMA))

    def finish(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(parts):
            numbers, spans, kept = [], [], []
            for i in range(part.num_rows):
                words = part["text"][i].as_buffer().to_pybytes().split()  # at ASCII white space
                runs = []
                if part["marks"][i].is_valid:
                    start, keys = candidates(part, i)
                    sent = _few(keys)
                    start = start[np.isin(keys, sent[_spread(part["marks"][i].as_py(), sent, fragments) > 0])]
                    change = np.zeros(len(words) + 1, np.int32)
                    np.add.at(change, start, 1), np.add.at(change, start + LENGTH, -1)
                    edge = np.flatnonzero(np.diff(np.r_[False, np.cumsum(change[:-1]) > 0, False].astype(np.int8)))
                    runs = list(zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True))
                numbers.append(len(words))
                spans.append([{"first": a, "last": b - 1} for a, b in runs])
                for a, b in reversed(runs):
                    del words[a:b]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part["rest"], pa.array(numbers, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["rest", "n_words", "spans", "kept"])

    done = marked.join(repeated, "id", "left").mapInArrow(
        finish, f"rest {plain.schema['rest'].dataType.simpleString()}, n_words long, "
                "spans array<struct<first:bigint,last:bigint>>, kept string")
    return done.select(F.col("rest.key").alias(key), "n_words", "spans", "kept",
                       *[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(keep or [])])
