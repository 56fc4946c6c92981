"""Similarity digests: improbable byte windows of a text in a chain of Bloom
filters, comparable without the text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import prefix_hash, span_hash
from tidemark.session import stored

WINDOW = 64
#: Neighbouring windows among which a feature must be the rarest, and how
#: many such neighbourhoods it must win.
REACH = 64
WINS = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
#: Entropy in bits of an ordinary 64-byte window of prose.
TYPICAL = 4.0
#: Share of the possible overlap that counts as chance.
CHANCE = 0.1

_SCALE = 1 << 20
_TERMS = np.array([0] + [round(c * np.log2(c) * _SCALE) for c in range(1, WINDOW + 1)], np.int64)


def rarity(data: np.ndarray) -> np.ndarray:
    """How far the entropy of each 64-byte window lies from that of prose, in
    thousandths of a bit.  Sliding a window by a byte changes two counts, and
    all sums are whole numbers, so equal windows agree wherever they lie."""
    n = len(data) - WINDOW + 1
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for at in range(0, len(data), 1 << 16):  # small enough for the cache
        part = data[at : at + (1 << 16) + WINDOW - 1]
        for d in range(1, WINDOW):
            same = (part[:-d] == part[d:])[: 1 << 16].view(np.uint8)
            ahead[at : at + len(same)] += same
            behind[at + d : at + d + len(same)] += same
    leaving, coming = ahead[: n - 1], behind[WINDOW:]
    steps = _TERMS[coming + 1] - _TERMS[coming] + _TERMS[leaving] - _TERMS[leaving + 1]
    first = _TERMS[np.bincount(data[:WINDOW], minlength=256)].sum()
    total = first + np.concatenate([[0], np.cumsum(steps)])
    entropy = np.log2(WINDOW) * _SCALE - total / WINDOW
    return np.abs(entropy - TYPICAL * _SCALE).astype(np.int64) * 1000 // _SCALE


def digests(texts: list[bytes]) -> list[np.ndarray]:
    """The chain of Bloom filters of each text: an array of 256-byte rows.  An
    empty text has no filter."""
    gap = WINDOW + REACH  # zero bytes keep texts apart
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + gap) - (lengths + gap)
    data = np.frombuffer((b"\0" * gap).join(texts) + b"\0" * gap, np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, starts, 1), np.add.at(inside, starts + lengths, -1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    n = len(data) - WINDOW + 1
    # Rarest first, ties to the left; windows that start outside lose.
    rank = np.where(inside[:n], 8191 - np.minimum(rarity(data), 8190), 8192)
    best, reach = (rank << 40) + np.arange(n), 1
    while reach < REACH:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    wins = np.bincount(best[inside[: len(best)]] & ((1 << 40) - 1), minlength=n)
    owner = np.searchsorted(starts, np.arange(len(wins))[wins > 0], "right") - 1
    chosen = np.flatnonzero(wins)
    keep = wins[chosen] >= np.clip(lengths[owner] // 4, 1, WINS)
    chosen, owner = chosen[keep], owner[keep]
    hashes = span_hash(prefix_hash(data), chosen, chosen + WINDOW)
    order = np.lexsort((chosen, hashes, owner))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    order = np.sort(order[fresh])  # a feature counts once, where it comes first
    hashes, owner = hashes[order], owner[order]
    counts = np.bincount(owner, minlength=len(texts))
    chain = -(-counts // FILTER_FEATURES)
    first = np.cumsum(chain) - chain
    place = first[owner] + (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) // FILTER_FEATURES
    bits = np.zeros((int(chain.sum()), FILTER_BITS), bool)
    for i in range(5):
        bits[place, (hashes >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = True
    return np.split(np.packbits(bits, 1), first[1:])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two digests from 0 to 1: for each filter of the shorter
    one, the best overlap with a filter of the other beyond what chance gives,
    as a share of the most possible; then their mean."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if (len(a), a.tobytes()) > (len(b), b.tobytes()):
        a, b = b, a
    bits_b, total = np.bitwise_count(b).sum(1, dtype=np.int64), 0.0
    for row in a:
        bits = int(np.bitwise_count(row).sum())
        both = np.bitwise_count(row & b).sum(1, dtype=np.int64)
        most, chance = np.minimum(bits, bits_b), bits * bits_b / FILTER_BITS
        floor = chance + CHANCE * (most - chance)
        total += float(np.clip((both - floor) / np.maximum(most - floor, 1e-9), 0, 1).max())
    return total / len(a)


def splice(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the next one's start."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _results(rows: list[tuple[int | None, str]], size: int = 1 << 20) -> Iterator[tuple]:
    """Compare each text but the last with its edited self and with the next."""
    at, carried = 0, None
    while at < len(rows) - 1:
        stop, total = at, 0
        while stop < len(rows) - 1 and (stop == at or total < size):
            total += len(rows[stop][1])
            stop += 1
        own = [t.encode() for _, t in rows[at : stop + 1]]
        edited = [splice(rows[i][1], rows[i + 1][1]).encode() for i in range(at, stop)]
        # The first text was the last of the group before.
        found = ([carried] if carried is not None else []) + digests(own[carried is not None :])
        for i, changed, text in zip(range(stop - at), digests(edited), edited, strict=True):
            yield (rows[at + i][0], len(rows[at + i][1]), hashlib.sha256(text).hexdigest(), found[i].tobytes(),
                   changed.tobytes(), likeness(found[i], changed), likeness(found[i], found[i + 1]))
        at, carried = stop, found[-1]


COLUMNS = [("doc_id", "long", pa.int64()), ("n_chars", "long", pa.int64()), ("edited_sha256", "string", pa.string()),
           ("fingerprint", "binary", pa.binary()), ("edited_fingerprint", "binary", pa.binary()),
           ("near_edited", "double", pa.float64()), ("near_next", "double", pa.float64())]


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Digest every text, and test the digest on an edited copy and on the next
    document.

    The next document is that with the next smaller key, and after the last
    comes the first; equal keys follow a hash of their texts, null keys come
    last.  Returns key, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` (base64) and the likenesses ``near_edited`` and
    ``near_next``.  A null text counts as empty and has an empty fingerprint.
    A lone document is its own next.

    Rows are range-partitioned once.  A task knows the next text of all its
    rows but the last; first and last texts of partitions are stored and meet
    in a second, small step.
    """
    schema = pa.schema([(n, a) for n, _, a in COLUMNS]
                       + [("lane", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema)],
                                          schema=pa.schema(list(schema)[: len(rows[0])]))

    def lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first, last = None, []
        for part in batches:
            for at in range(0, part.num_rows, 2000):
                piece = part.slice(at, 2000)
                rows = last + list(zip(piece["id"].to_pylist(), piece["text"].to_pylist(), strict=True))
                first = rows[0][1] if first is None else first
                if len(rows) > 1:
                    yield batch([(*r, None, None, None) for r in _results(rows)])
                last = rows[-1:]
        if last:
            yield batch([(last[0][0], *[None] * 6, TaskContext.get().partitionId(), first, last[0][1])])

    ordered = (docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange(F.desc_nulls_last("id"), "tie")
               .sortWithinPartitions(F.desc_nulls_last("id"), "tie").drop("tie"))
    kinds = ", ".join(f"{n} {k}" for n, k, _ in COLUMNS)
    found = stored(ordered.mapInArrow(lane, kinds + ", lane int, first_text string, last_text string"), "fingerprints")
    edges = found.filter("lane is not null")
    lanes = edges.select("lane").withColumn("next", F.coalesce(
        F.lead("lane").over(Window.orderBy("lane")),
        F.min("lane").over(Window.orderBy("lane").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for r in part.to_pylist():
                yield batch(list(_results([(r["doc_id"], r["last_text"]), (None, r["next_text"])])))

    met = (edges.select("doc_id", "last_text", "lane").join(lanes, "lane")
           .join(edges.select(F.col("lane").alias("next"), F.col("first_text").alias("next_text")), "next")
           .select("doc_id", "last_text", "next_text").mapInArrow(meet, kinds))
    both = found.filter("lane is null").select(*[n for n, _, _ in COLUMNS]).unionByName(met)
    plain = lambda c: F.regexp_replace(F.base64(c), "\\s", "")
    return (both.withColumns({c: plain(c) for c in ("fingerprint", "edited_fingerprint")})
            .withColumnRenamed("doc_id", key))
