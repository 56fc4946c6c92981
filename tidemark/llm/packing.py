"""Packing tokenised documents into fixed-length training sequences, with
every sequence close to a target mixture of sources."""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

LENGTH = 2048
END_ID = 1
BUFFER_WINDOWS = 64
CACHE_ENTRIES = 800_000
#: Partitions whose tails meet in one group.
TAILS = 256
#: Sources with a target of their own, the largest first; smaller ones fill up.
MAX_SOURCES = 10_000

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, source string")


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process; tasks that follow find its words known."""
    return WordTokenizer(path)


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit integers.

    For vocabularies whose pre-tokens never hold a space and never mix letters
    with signs: words between spaces are then encoded once each and kept in a
    bounded cache.  New words are encoded many at a time.  Where each is one
    run of letters, the tokens that end a run tell them apart; other words have
    a mark of known id between them.
    """

    MARK = "|"
    RUN_END = "</w>"
    #: Signs that often follow a word; the word itself is then encoded without.
    SIGNS = ",."

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_run[[i for token, i in vocabulary.items() if token.endswith(self.RUN_END)]] = True
        (self.mark,) = self._ids([self.MARK])[0]
        self.signs = {sign: self._ids([sign])[0].tobytes() for sign in self.SIGNS}
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_runs(self, words: list[str]) -> list[str]:
        """Learn words of letters; returns those that turn out to be several
        runs once normalised."""
        left = []
        groups = [words[at : at + 100] for at in range(0, len(words), 100)]
        for group, ids in zip(groups, self._ids([" ".join(g) for g in groups]), strict=True):
            ends = (4 * (np.flatnonzero(self.ends_run[ids]) + 1)).tolist()
            if len(ends) == len(group):
                coded = ids.tobytes()
                self.known.update(zip(group, map(coded.__getitem__, map(slice, [0, *ends], ends))))
            else:
                left += group
        return left

    def _learn_marked(self, words: list[str]) -> None:
        plain = [w for w in words if self.MARK not in w]
        groups = [plain[at : at + 100] for at in range(0, len(plain), 100)]
        for group, ids in zip(groups, self._ids([f" {self.MARK} ".join(g) for g in groups]), strict=True):
            coded, at = ids.tobytes(), 0
            for word, end in zip(group, [*(4 * np.flatnonzero(ids == self.mark)).tolist(), len(coded)], strict=True):
                self.known[word] = coded[at:end]
                at = end + 4
        marked = [w for w in words if self.MARK in w]
        self.known.update(zip(marked, (ids.tobytes() for ids in self._ids(marked)), strict=True))

    def _learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > CACHE_ENTRIES:
            self.known.clear()
        # A letter beyond ASCII can end in a combining mark, which joins the sign.
        signed = [w for w in words if w[-1:] in self.signs and w[:-1].isalpha() and w[-2].isascii()]
        runs = {w for w in words if w.isalpha()}
        runs.update(w for w in (w[:-1] for w in signed) if w not in self.known)
        others = set(words).difference(runs, signed)
        self._learn_marked([*others, *self._learn_runs(list(runs))])
        self.known.update((w, self.known[w[:-1]] + self.signs[w[-1]]) for w in signed)

    def encode(self, texts: list[str]) -> list[bytes]:
        words: list[str] = []
        ends = [0]
        for text in texts:
            words += text.replace("\n", " ").split(" ")
            ends.append(len(words))
        coded = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(coded) if ids is None]
        self._learn(list({words[i] for i in missing}))
        for i in missing:
            coded[i] = self.known[words[i]]
        return [b"".join(coded[a:b]) for a, b in itertools.pairwise(ends)]


class MixturePacker:
    """Deficit round-robin over one queue of documents for each source.

    For each window of ``length`` tokens, a source's deficit grows by its share
    of the window, and the source gives tokens until the deficit is used up.
    Room that empty queues leave goes to the sources with most tokens waiting,
    whose deficits go below 0; so later windows make up for it.
    """

    def __init__(self, shares: dict[str | None, float], length: int, first_sequence: int,
                 deficits: dict | None = None):
        self.shares, self.length, self.sequence = shares, length, first_sequence
        self.queues: dict[str | None, deque] = {}
        self.waiting: dict[str | None, int] = {}
        self.deficits = dict(deficits or {})

    def add(self, source: str | None, doc_id: int | None, ids: bytes, start: int, total: int) -> None:
        self.queues.setdefault(source, deque()).append((doc_id, ids, start, total))
        self.waiting[source] = self.waiting.get(source, 0) + len(ids) // 4

    def _take(self, source: str | None, most: int, room: list) -> int:
        """Move up to ``most`` tokens from a queue into the window."""
        queue, taken = self.queues[source], 0
        while queue and taken < most:
            doc_id, ids, start, total = queue.popleft()
            n = min(len(ids) // 4, most - taken)
            room.append((source, doc_id, ids[: 4 * n], start, total))
            if 4 * n < len(ids):
                queue.appendleft((doc_id, ids[4 * n :], start + n, total))
            taken += n
        self.waiting[source] -= taken
        self.deficits[source] = self.deficits.get(source, 0.0) - taken
        return taken

    def window(self, length: int) -> Iterator[tuple]:
        """Fill one sequence of exactly ``length`` waiting tokens."""
        room: list = []
        for source, share in self.shares.items():
            self.deficits[source] = self.deficits.get(source, 0.0) + share * length
        left = length
        for source in sorted((s for s in self.queues if self.waiting[s]), key=lambda s: -self.deficits[s] if s in self.deficits else 0):
            due = int(self.deficits.get(source, 0))
            if due > 0 and left:
                left -= self._take(source, min(due, left), room)
        while left:
            left -= self._take(max(self.waiting, key=self.waiting.__getitem__), left, room)
        offset = 0
        for source, doc_id, ids, start, total in room:
            yield doc_id, start, len(ids) // 4, zlib.crc32(ids), total, self.sequence, offset, source
            offset += len(ids) // 4
        self.sequence += 1

    def full(self, keep: int) -> Iterator[tuple]:
        """Windows while more than ``keep`` tokens wait."""
        while sum(self.waiting.values()) >= keep + self.length:
            yield from self.window(self.length)

    def rest(self) -> Iterator[tuple]:
        """All that is left, the last of it in sequences whose lengths are
        powers of two, which need no padding."""
        yield from self.full(0)
        left = sum(self.waiting.values())
        while left:
            length = 1 << (left.bit_length() - 1)
            yield from self.window(length)
            left -= length


def _rows(found: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in found:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH,
                   shares: dict[str | None, float] | None = None, key: str = "doc_id",
                   text: str = "text", source: str = "source") -> DataFrame:
    """Cut and pack all documents into sequences of ``length`` tokens.

    Returns one row for each piece: key, ``start`` and ``length`` in the
    document's ids, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence, and ``source``.  ``shares`` are target proportions of
    tokens; left out, each source's share of all text is taken.  Every
    document ends with id 1, so a null or empty text gives one token.

    Documents are first cut into pieces of at most ``length`` tokens, which a
    hash deals over all partitions and puts in order there.  So every task
    meets all sources throughout, however the table is stored and however long
    a document is.  A task packs its pieces as they arrive and holds at most
    ``BUFFER_WINDOWS`` windows of waiting tokens and one batch of pieces.
    What waits when its rows end goes on, with the deficits, to a second round
    in which tails of many partitions meet.  Only the tail of that round makes
    sequences shorter than ``length``; their lengths are powers of two.
    """
    if shares is None:
        sizes = docs.groupBy(source).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("n"))
        top = sizes.orderBy(F.desc("n"), F.col(source)).limit(MAX_SOURCES).collect()
        everything = sizes.agg(F.sum("n")).first()[0] or 1
        shares = {r[source]: r["n"] / everything for r in top}
    columns = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"),
                          F.col(source).cast("string").alias("source"))
    names = [c.split()[0] for c in PIECES.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in PIECES.split(", ")]
                       + [("lane", pa.int32()), ("ids", pa.binary()), ("deficit", pa.float64())])

    cut_schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()),
                            ("total", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokenizer(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, found = batch.slice(at, 256).to_pydict(), []
                coded = tokens.encode([t or "" for t in rows["text"]])
                for doc_id, ids, name in zip(rows["doc_id"], coded, rows["source"], strict=True):
                    ids += end
                    found += [(doc_id, name, start, len(ids) // 4, ids[4 * start : 4 * (start + length)])
                              for start in range(0, len(ids) // 4, length)]
                yield from _rows(iter(found), cut_schema)

    dealt = (columns.mapInArrow(cut, "doc_id long, source string, start long, total long, ids binary")
             .withColumn("turn", F.xxhash64("doc_id", "start", "ids")).repartition("turn").sortWithinPartitions("turn"))

    def lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        packer = MixturePacker(shares, length, part << 32)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    rows = batch.slice(at, 256).to_pydict()
                    for name, doc_id, ids, start, total in zip(*(rows[c] for c in ("source", "doc_id", "ids", "start", "total")), strict=True):
                        packer.add(name, doc_id, ids, start, total)
                    yield from packer.full(BUFFER_WINDOWS * length)
            yield from packer.full(0)

        yield from _rows(((*row, None, None, None) for row in pieces()), schema)
        tail = [(doc_id, start, None, None, total, None, None, name, part, ids, None)
                for name, queue in packer.queues.items() for doc_id, ids, start, total in queue]
        tail += [(None,) * 7 + (name, part, None, deficit) for name, deficit in packer.deficits.items()]
        yield from _rows(iter(tail), schema)

    first = stored(dealt.mapInArrow(lane, PIECES + ", lane int, ids binary, deficit double"), "packing")

    def meet(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("lane", "ascending")]).to_pylist()
        deficits: dict = {}
        for r in rows:
            if r["ids"] is None:
                deficits[r["source"]] = deficits.get(r["source"], 0.0) + r["deficit"]
        packer = MixturePacker(shares, length, (1 << 62) + (rows[0]["lane"] // TAILS << 32), deficits)
        for r in rows:
            if r["ids"] is not None:
                packer.add(r["source"], r["doc_id"], r["ids"], r["start"], r["doc_tokens"])
        found = list(_rows(packer.rest(), pa.schema(list(schema)[:8])))
        return pa.Table.from_batches(found, pa.schema(list(schema)[:8]))

    tails = first.filter(F.col("lane").isNotNull()).withColumn("many", F.floor(F.col("lane") / TAILS))
    packed = first.filter(F.col("lane").isNull()).select(*names).unionByName(
        tails.groupBy("many").applyInArrow(meet, PIECES))
    return packed.withColumnRenamed("doc_id", key) if key != "doc_id" else packed
