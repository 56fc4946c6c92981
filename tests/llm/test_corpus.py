"""Corpus operators on small built rows, against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import arrays, fingerprints, language, mixing, neighbours, packing, quality, repeats, sharding, shingles, toxicity
from tidemark.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, score string"


def _word(rnd, letters="abcdefgh"):
    return "".join(rnd.choice(letters) for _ in range(rnd.randint(2, 7)))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, edited copies, shared passages, odd texts."""
    rnd = random.Random(3)
    texts = [" ".join(_word(rnd) for _ in range(rnd.randint(20, 200))) + "." for _ in range(40)]
    passage = " ".join(_word(rnd) for _ in range(60))
    for i in range(12):
        words = texts[i].split(" ")
        words[rnd.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
        texts.append(f"{_word(rnd)} {passage} {_word(rnd)} é{_word(rnd)}")
    texts += [texts[0]] * 5 + [None, "", " \n", "one", "One", "123 456", "x" * 700, "é" * 300, "a b c d e " * 900]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    made = [(i, t, "aa", [None, "s1", "s2", "s3"][i % 4], len(t or ""), 1, "x", "y") for i, t in rows]
    return spark.createDataFrame(made, SCHEMA).repartition(3).cache()


def test_shards_are_gapless_and_grow_into_the_new_one(docs, rows):
    found = sharding.shard_documents(docs, 16).collect()
    assert len(found) == len(rows)
    for _, group in itertools.groupby(sorted(found, key=lambda r: (r.shard, r.slot)), key=lambda r: r.shard):
        assert [r.slot for r in group] == list(range(len([r for r in found if r.shard == _])))
    assert all(r.grown_shard in (r.shard, 16) for r in found)
    texts = dict(rows)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in found)


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_shared_n_grams_are_found_with_little_beside_them():
    n, sets = 2_000_000, 1000
    keys = arrays.mix(np.random.default_rng(1).integers(0, n, n).astype(np.uint64))
    owner = np.repeat(np.arange(sets), n // sets)
    blocks = pa.Table.from_pylist(list(arrays.blocks(np.arange(sets), owner, keys, 1)), schema=arrays.BLOCK_ARROW)
    tracemalloc.start()
    try:
        found = shingles._repeated(blocks)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    _, place, count = np.unique(np.unique(np.stack([keys, owner.astype(np.uint64)], 1), axis=0)[:, 0],
                                return_inverse=True, return_counts=True)
    assert sorted(found["shown"].to_pylist()) == sorted(count[place][count[place] > 1].tolist())
    assert most < 6 * keys.nbytes


@pytest.mark.parametrize("whole", [False, True])
def test_repeats_match_brute_force(docs, rows, whole):
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, whole_characters=whole, keep=["score"]).collect()}
    seen = set()
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        kept = bytes(found[i].kept)
        assert found[i].n_bytes == len(data) and found[i].score == "y"
        if whole:
            kept.decode()
            assert (~gone).sum() <= len(kept) <= (~gone).sum() + 2 * len(found[i].spans) + 2
        else:
            assert kept == bytes(np.frombuffer(data, np.uint8)[~gone])


def test_surroundings_are_told_apart_by_their_whole_hash(spark):
    """Made-up texts that share 56 bytes and, in their surroundings, the upper
    half of a 64-bit hash; no 100 bytes of them are equal."""
    shared = "gayqpqbpeeiageqhuarslylxprzqdpocwucjsoslqjpetuvruifllozn"
    texts = ["dlpphgnzjgupkkxerwyerxmgligyazyldejoxdtihptw" + shared + "louxhwjnyhdvjsuwrqslvrzmvemswptcztfyshdlseyh",
             "hlqsdpnjalfbuyjmabmllpdekjnusrrbgiwyeztodwgj" + shared + "gfrirwsutnvjrpyxhktikntahimogsututhxmfigtxyt"]
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == dict(enumerate(texts))


def test_repeats_among_rows_that_share_a_key(spark):
    rnd = random.Random(4)
    a, b, c = (" ".join(_word(rnd) for _ in range(60)) for _ in range(3))
    made = [(5, a), (5, a), (5, b), (7, b), (7, "short"), (7, "short"), (2, c), (9, c + a), (None, a), (None, a)]
    df = spark.createDataFrame(made, "doc_id long, text string").repartition(3)
    found = [(r.doc_id, r.n_bytes, bytes(r.kept).decode()) for r in repeats.remove_repeats(df).collect()]
    left = [(5, a, a), (5, a, ""), (5, b, b), (7, b, ""), (7, "short", "short"), (7, "short", "short"),
            (2, c, c), (9, c + a, ""), (None, a, a), (None, a, a)]
    assert sorted(found, key=str) == sorted(((i, len(t), kept) for i, t, kept in left), key=str)


def test_levelled_index_knows_what_came_before():
    keys = np.random.default_rng(1).integers(0, 5000, 20_000).astype(np.uint64)
    index, seen, expected = repeats.LevelledIndex(), [], set()
    for part in np.array_split(keys, 37):
        seen += index.add(part).tolist()
    assert seen == [k in expected or expected.add(k) is not None for k in keys.tolist()]
    assert len(index.levels) <= 13


def test_mix_meets_targets_and_reruns_agree(docs):
    first = mixing.mix_sources(docs, [5, 2, 1]).collect()
    again = mixing.mix_sources(docs.repartition(5), [5, 2, 1]).collect()
    assert sorted((r.doc_id, r.taken) for r in first) == sorted((r.doc_id, r.taken) for r in again)
    total = sum(r["size"] for r in first)
    targets = {r.source: r.target for r in first}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in first if r.source == source]
        assert all(r.taken <= 2 * r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own) / 2 + 1e-6


def test_packing_keeps_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer_path()).encode
    ids = {i: [*encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    pieces = packing.pack_documents(docs, tokenizer_path(), length=256).collect()
    for i, group in itertools.groupby(sorted(pieces, key=lambda r: (r.doc_id, r.start)), key=lambda r: r.doc_id):
        at = 0
        for r in group:
            part = np.array(ids[i][at : at + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part), len(ids[i]))
            at += r.length
        assert at == len(ids[i])
    for _, group in itertools.groupby(sorted(pieces, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        assert at <= 256 and at & (at - 1) == 0


def test_windows_mix_sources_of_a_table_stored_by_source(spark):
    rnd = random.Random(7)
    made = [(i, " ".join(_word(rnd) for _ in range(40)), "a" if i < 1500 else "b") for i in range(2000)]
    made.append((2000, " ".join(_word(rnd) for _ in range(20_000)), "b"))
    df = spark.createDataFrame(made, "doc_id long, text string, source string").coalesce(1)
    mixed = {}
    for r in packing.pack_documents(df, tokenizer_path(), length=256, shares={"a": 0.6, "b": 0.4}).collect():
        mixed.setdefault(r.sequence_id, {"a": 0, "b": 0})[r.source] += r.length
    parts = np.array([m["a"] / 256 for m in mixed.values() if sum(m.values()) == 256])
    assert len(parts) > 300
    assert np.mean(abs(parts - 0.6) < 0.05) > 0.95


def test_digests_follow_the_text(docs, rows):
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    texts = dict(rows)
    for i, r in found.items():
        own, following = texts[i] or "", texts[(i - 1) % len(texts)] or ""
        half = len(own) // 2
        assert r.edited_sha256 == hashlib.sha256((own[: len(own) - half] + following[:half]).encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert len({found[i].fingerprint for i, t in rows if t == texts[0]}) == 1


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 12))
    vectors[100:150] = vectors[7]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [0.0] * 12), (402, [float("nan")] * 12), (403, [1.0]), (None, [1.0] * 12)]
    df = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 400, 50):
        near = np.round(unit @ unit[q], 9)
        best = [i for i in np.lexsort((np.arange(400), -near)) if i != q][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_neighbours_in_a_larger_table_are_complete(spark):
    vectors = np.random.default_rng(6).normal(size=(16_000, 64))
    table = pa.table({"vec_id": np.arange(16_000), "embedding": vectors.tolist()})
    found = neighbours.nearest_neighbours(spark.createDataFrame(table), F.col("vec_id") % 100 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = {(q, i) for q in range(0, 16_000, 100) for i in np.argsort(-(unit @ unit[q]))[1:6].tolist()}
    assert {(r.query_id, r.vec_id) for r in found} == best


def test_hashed_neighbours_find_nearly_all_and_score_them_exactly(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(5_000, 64)).astype(np.float32)
    vectors[2_000:4_000] = vectors[0] + 0.01 * rng.normal(size=(2_000, 64))  # one crowded bucket
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(5_000), "embedding": list(vectors)}))
    is_query = F.col("vec_id") % 50 == 0
    best = {(r.query_id, r.vec_id): r.score for r in neighbours.nearest_neighbours(table, is_query).collect()}
    found = neighbours.hashed_neighbours(table, is_query).collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, n) for q in range(0, 5_000, 50) for n in range(1, 6)]
    assert sum(best.get((r.query_id, r.vec_id)) == r.score for r in found) >= 0.95 * len(best)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert all(r.score == pytest.approx(unit[r.query_id] @ unit[r.vec_id], abs=1e-12) for r in found)


def test_hashed_neighbours_split_large_buckets_alike(spark, monkeypatch):
    vectors = np.random.default_rng(9).normal(size=(600, 8))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(600), "embedding": list(vectors)}))
    whole = neighbours.hashed_neighbours(table, F.col("vec_id") % 3 == 0).collect()
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 16)
    assert sorted(neighbours.hashed_neighbours(table, F.col("vec_id") % 3 == 0).collect()) == sorted(whole)


def test_hashed_neighbours_in_a_tiny_table_are_all_others(spark):
    made = [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 2.0]), (3, [0.0, 2.0]), (4, [0.0, 2.0]), (5, None), (6, [0.0, 0.0]),
            (7, [None, 1.0]), (8, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    found = neighbours.hashed_neighbours(df, F.lit(True)).collect()
    assert {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in range(1, 9)} == {
        1: [3, 4, 2], 2: [3, 4, 1], 3: [4, 1, 2], 4: [3, 1, 2], 5: [], 6: [], 7: [], 8: []}
    assert neighbours.hashed_neighbours(df.filter("false"), F.lit(True)).count() == 0


def _labelled(spark, n=600):
    """Made-up texts in two alphabets; some hold made-up bad words."""
    rnd, out = random.Random(5), []
    for i in range(n):
        letters = ["abcdef", "mnopqr"][i % 2]
        words = [_word(rnd, letters) for _ in range(40)]
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words[rnd.randrange(40)] = rnd.choice(["zzfoul", "zzvile"])
        out.append((i, " ".join(words[:20]) + ". " + " ".join(words[20:]), ["aa", "mm"][i % 2], toxic))
    return spark.createDataFrame([*out, (n, None, "aa", None), (n + 1, "12 34", None, 0)],
                                 "doc_id long, text string, lang string, toxic int")


def test_language_and_toxicity_on_held_out_documents(spark):
    made = _labelled(spark)
    truth = {r.doc_id: r for r in made.collect()}
    tagged = language.identify_languages(made).collect()
    assert all(r.lang_pred == truth[r.doc_id].lang for r in tagged if r.held_out and r.doc_id < 600)
    assert {r.lang_pred for r in tagged if r.doc_id >= 600} == {"und"}
    scored = toxicity.score_toxicity(made.select("doc_id", "text"), made.select("doc_id", "toxic")).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 600]
    assert np.mean([r.predicted == truth[r.doc_id].toxic for r in held]) > 0.97
    assert all("zz" in r.sentence for r in held if r.predicted and truth[r.doc_id].toxic)


def test_empty_tables(docs, spark):
    none = docs.filter("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for found in (sharding.shard_documents(none, 16), mixing.mix_sources(none, [5, 2, 1]), shingles.near_duplicates(none),
                  repeats.remove_repeats(none), packing.pack_documents(none, tokenizer_path()),
                  fingerprints.fingerprint_documents(none), language.identify_languages(none),
                  toxicity.score_toxicity(none, labels), neighbours.nearest_neighbours(vectors, F.lit(True))):
        assert found.count() == 0


def test_pipeline_stages_keep_columns(spark, docs):
    import corpus_pipeline

    columns = docs.select(corpus_pipeline.COLUMNS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = stage(spark, columns, "")
        assert columns.columns == corpus_pipeline.COLUMNS and columns.count() > 0


def test_quality_separates_junk_and_shrinks_small_sites(spark):
    rnd, made = random.Random(8), []
    for i in range(400):
        good = int(i % 4 > 0)
        words = [_word(rnd) for _ in range(60)] if good else ["$$$", "BUY!!"] * 30  # made-up junk
        made.append((i, " ".join(words), ["a", "b", None][i % 3] if i else "tiny", "p", good))
    made.append((400, None, None, None, None))
    df = spark.createDataFrame(made, "doc_id long, text string, host string, path string, quality int")
    found = {r.doc_id: r for r in quality.score_quality(df.drop("quality"), df.select("doc_id", "quality"), ["host", "path"]).collect()}
    assert len(found) == 401
    assert all(found[i].keep == g for i, _, _, _, g in made[:400])
    # One bad document hardly moves its site from the mean of all.
    assert found[0].site_score > 0.3
    none = df.filter("doc_id < 0")
    assert quality.score_quality(none, none.select("doc_id", "quality"), ["host"]).count() == 0
