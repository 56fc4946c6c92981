"""Near-duplicate documents by an exact Jaccard join on word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import BLOCK_ARROW, BLOCK_SCHEMA, batches, blocks, mix, pieces, prefix_hash, span_hash, text_slices, unblock
from tidemark.operators.components import connected_components
from tidemark.session import stored

WORDS = 5
PERCENT = 75
#: N-grams of a document by which it looks for a centre.
SKETCH = 8
ROUNDS = 2
#: N-grams that are sorted at a time, about.
SORTED = 1 << 18
REPEATED = pa.schema([("digest", pa.int64()), ("gram", pa.int64()), ("shown", pa.int32()), ("id", pa.int64()), ("size", pa.int64())])

_BLANK = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int = WORDS) -> Iterator[np.ndarray]:
    """The set of hashed word n-grams of each text, ascending.  The ascending
    hashes are the global order of n-grams."""
    data = _LOWER[data]
    blank = _BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = ~blank, ~blank
    first[1:] &= blank[:-1] | edge[1:-1]
    last[:-1] &= blank[1:] | edge[1:-1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    words = span_hash(prefix_hash(data), start, stop)
    cuts = np.searchsorted(start, offsets)
    grams = words
    for _ in range(n - 1):
        grams = mix(grams[:-1] * np.uint64(3) + words[len(words) - len(grams) + 1 :]) if len(grams) else grams
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b - a >= n:
            found = np.sort(grams[a : b - n + 1])
            yield found[np.r_[True, found[1:] != found[:-1]]]
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for word in words[a:b]:
                whole = mix(whole * np.uint64(5) + word)
            yield whole
        else:
            yield words[:0]


def _shown(docs: DataFrame, fragments: int) -> DataFrame:
    """Blocks of the n-grams of all documents.  A digest of the whole set
    stands for the document, so equal sets count as one; keys and sizes travel
    along."""
    def show(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for part in pieces(parts):
                ids = part["id"].to_numpy()
                for first, data, offsets in text_slices(part["text"]):
                    sets = list(shingle_sets(data, offsets))
                    own = ids[first : first + len(sets)]
                    digests = np.array([mix(s + np.uint64(len(s))).sum(dtype=np.uint64) for s in sets], np.uint64)
                    digests = digests.view(np.int64)
                    facts = np.stack([own, [len(s) for s in sets], digests], 1)
                    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                    yield from blocks(digests, owner, np.concatenate(sets), fragments, facts)
        yield from batches(rows(), BLOCK_ARROW)

    return docs.mapInArrow(show, BLOCK_SCHEMA)


def _repeated(table: pa.Table) -> pa.Table:
    """N-grams of one range that several sets have, with how many do; and the
    facts that came along.  Part after part of the range is sorted, so that
    little is held beside the n-grams themselves."""
    sets, keys = unblock(table)
    parts = 1 + len(keys) // SORTED
    place = (keys % np.uint64(parts)).astype(np.int32)
    found = [_shared(sets[own], keys[own]) for own in (place == part for part in range(parts))]
    del sets, keys, place
    facts = np.concatenate([np.zeros((0, 3), np.int64), *(np.frombuffer(e, np.int64).reshape(-1, 3)
                                                          for e in table["extra"].to_pylist() if e is not None)])
    none = pa.nulls(len(facts))
    return pa.concat_tables([*found, pa.Table.from_arrays(
        [pa.array(facts[:, 2]), none.cast(pa.int64()), none.cast(pa.int32()), pa.array(facts[:, 0]), pa.array(facts[:, 1])],
        schema=REPEATED)])


def _shared(sets: np.ndarray, keys: np.ndarray) -> pa.Table:
    """N-grams that several sets have, once for each set."""
    order = np.lexsort((sets, keys))
    sets, keys = sets[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
    sets, keys = sets[new], keys[new]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    count = np.diff(np.r_[first, len(keys)])
    many = np.repeat(count, count)
    keep = many > 1
    none = pa.nulls(int(keep.sum()), pa.int64())
    return pa.Table.from_arrays(
        [pa.array(sets[keep]), pa.array(keys[keep].view(np.int64)), pa.array(many[keep].astype(np.int32)), none, none],
        schema=REPEATED)


def _linked(pairs: DataFrame, segments: DataFrame, sizes: DataFrame) -> DataFrame:
    """Of pairs (a, b), those at or above the threshold: overlaps are counted
    in each fragment and summed for each pair."""
    left = segments.select(F.col("id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = segments.select(F.col("id").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    part = F.size(F.array_intersect("grams_a", "grams_b"))
    total = (pairs.join(left, "a").join(right, ["b", "fragment"])
             .groupBy("a", "b").agg(F.sum(part).alias("common")))
    total = (total.join(sizes.select(F.col("id").alias("a"), F.col("size").alias("size_a")), "a")
             .join(sizes.select(F.col("id").alias("b"), F.col("size").alias("size_b")), "b"))
    return total.filter(100 * F.col("common") >= PERCENT * (F.col("size_a") + F.col("size_b") - F.col("common"))).select("a", "b")


def _close(a: Column, b: Column) -> Column:
    """Whether two set sizes allow a link."""
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents connected by Jaccard similarity of 5-word shingles
    of 0.75 or more: key, ``n_shingles`` and ``component_id``.

    Words are runs of characters other than ASCII blanks, with A to Z in lower
    case; a shorter text is one shingle.  A null text or one without words has
    no shingle and is linked with nothing.  ``component_id`` is the smallest
    key of the group.  Rows that repeat a key are all returned with the result
    of one of them; rows without a key have null results.

    1. The global order of n-grams is cut into ranges, which are handled apart:
       which n-grams do several sets have?  Equal sets count as one.
    2. Only sets of which enough is shared can have a link.  Their rarest shared
       n-grams are kept, of which linked sets have one in common.
    3. Each document is compared with a likely centre, which settles most
       groups; then all pairs that share a kept n-gram and lie in different
       groups are compared.  So large groups don't expand into all pairs.
       Overlaps are counted in fragments of the order and summed for each pair.
    """
    spark = docs.sparkSession
    fragments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    found = stored(_shown(plain, fragments).groupBy("fragment").applyInArrow(
        _repeated, "digest long, gram long, shown int, id long, size long"), "shingles")
    facts = found.filter("id is not null").select("id", "size", "digest")
    same = facts.filter("size > 0").groupBy("digest").agg(F.min("id").alias("head"), F.max("size").alias("size"))
    need = F.ceil(F.col("size") * PERCENT / 100)
    grams = F.sort_array(F.collect_list(F.struct("shown", "gram"))).alias("grams")
    sets = stored(found.filter("gram is not null").groupBy("digest").agg(grams).join(same, "digest")
                  .filter(F.size("grams") >= need)
                  .select(F.col("head").alias("id"), "size", "digest", F.size("grams").alias("shared"),
                          (F.aggregate("grams", F.lit(0).cast("long"), lambda n, g: n + g["shown"]) / F.col("size")).alias("typical"),
                          F.slice("grams", F.lit(1), (F.size("grams") - need + 1).cast("int")).getField("gram").alias("grams")),
                  "shingles")
    heads = sets.select("id", "size")
    part = F.shiftrightunsigned("gram", 63).alias("fragment")  # two halves of the order
    segments = stored(found.filter("gram is not null").select("digest", "gram").join(sets.select("id", "digest"), "digest")
                      .groupBy("id", part).agg(F.collect_list("gram").alias("grams")), "shingles")

    # A text and its edited copies may be alike only through the text itself,
    # whose n-grams are the most common.  What it leaves looks for the next.
    groups, links = heads.select("id", F.col("id").alias("root")), None
    sketch = sets.select("id", "size", "typical", F.explode(F.slice(F.array_sort("grams"), 1, SKETCH)).alias("gram"))
    for _ in range(ROUNDS):
        grouped = groups.filter("id != root")
        alone = groups.join(grouped.select(F.col("id")).union(grouped.select("root")), "id", "left_anti").select("id")
        held = sketch.join(alone, "id")
        centres = held.groupBy("gram").agg(F.max(F.struct("typical", "id", "size")).alias("centre"))
        votes = (held.join(centres, "gram")
                 .filter((F.col("centre.id") != F.col("id")) & _close(F.col("centre.size"), F.col("size")))
                 .groupBy(F.col("id").alias("a"), F.col("centre.id").alias("b")).count())
        pairs = votes.groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b")
        groups, links = _grouped(heads, groups, links, _linked(pairs, segments, heads))

    # With each n-gram, how many shared ones the set has from there on.
    held = (sets.join(groups, "id").select("id", "size", "root", "shared", F.posexplode("grams").alias("at", "gram"))
            .withColumn("left", F.col("shared") - F.col("at")).drop("shared", "at"))
    meeting = held.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    held = stored(held.join(meeting.select("gram"), "gram"), "shingles")
    main = held.groupBy("gram", "root").count().groupBy("gram").agg(F.max(F.struct("count", "root")).alias("main"))
    # Two groups that meet at an n-gram can't both be its largest.
    outside = held.join(main, "gram").filter(F.col("root") != F.col("main.root")).drop("main")
    a, b = outside.alias("a"), held.alias("b")
    common = F.ceil(PERCENT * (F.col("a.size") + F.col("b.size")) / (100 + PERCENT))
    # At the first common n-gram, enough must be left for the common ones.
    enough = F.least("a.left", "b.left") >= common
    rest = (a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.root") != F.col("b.root"))
                   & _close(F.col("a.size"), F.col("b.size")) & enough)
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())
    groups, _ = _grouped(heads, groups, links, _linked(rest, segments, heads))

    named = (facts.join(same.select("digest", "head"), "digest", "left")
             .join(groups.withColumnRenamed("id", "head"), "head", "left")
             .groupBy("id").agg(F.max("size").alias("n_shingles"), F.min(F.coalesce("root", "head", "id")).alias("component_id"))
             .withColumnRenamed("id", "of"))
    return docs.select(F.col(key)).join(named, F.col(key) == F.col("of"), "left").drop("of")


def _grouped(heads: DataFrame, groups: DataFrame, links: DataFrame | None, fresh: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Groups (id, root) after new links, and all links so far."""
    fresh = stored(fresh, "shingles")
    if fresh.isEmpty():
        return groups, links
    links = fresh if links is None else links.unionByName(fresh)
    roots = connected_components(links, "a", "b")
    return stored(heads.select("id").join(roots.withColumnRenamed("node", "id"), "id", "left")
                  .select("id", F.coalesce("root", "id").alias("root")), "shingles"), links
