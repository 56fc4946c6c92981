"""Language identification of mixed-language text by a linear-chain
conditional random field over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import mix, pieces, prefix_hash, sentences, span_hash, text_slices

BUCKETS = 1 << 16
#: Documents of each language that the model is fitted on, at most.
ROWS_PER_LANGUAGE = 500
UNKNOWN = "und"


def word_features(data: np.ndarray, start: np.ndarray, stop: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Hashed features, one row for each word: the word (lexicon), the word
    with the one before it (n-gram), and prefixes and suffixes (affixes)."""
    prefix = prefix_hash(data)
    word = span_hash(prefix, start, stop)
    before = np.zeros_like(word)
    before[1:] = np.where(sentence[1:] == sentence[:-1], word[:-1], 0)
    found = [word, mix(word + mix(before + np.uint64(1)))]
    found += [span_hash(prefix, start, np.minimum(start + n, stop)) + np.uint64(n) for n in (2, 3)]
    found += [span_hash(prefix, np.maximum(stop - n, start), stop) + np.uint64(8 + n) for n in (1, 2, 3, 4)]
    return np.stack([(mix(h + np.uint64(i)) >> np.uint64(48)).astype(np.int32) for i, h in enumerate(found)], 1)


def marginals(scores: np.ndarray, transitions: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all sentences at once: the probability of each
    label for each word, and expected transition counts.

    Sentences are sorted by length, so step t works on those that have more
    than t words.
    """
    n, labels = scores.shape
    first = np.flatnonzero(np.r_[True, sentence[1:] != sentence[:-1]])
    length = np.diff(np.r_[first, n])
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0]), "left")
    emit = np.exp(scores - scores.max(1, keepdims=True))
    move = np.exp(transitions)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    state = emit[first]
    for t, k in enumerate(active):
        at = first[:k] + t
        if t:
            state = (state[:k] @ move) * emit[at]
        state = state / state.sum(1, keepdims=True)
        forward[at] = state
    counts = np.zeros((labels, labels))
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        ahead = emit[at] * backward[at]
        value = ahead @ move.T
        value /= value.sum(1, keepdims=True)
        backward[at - 1] = value
        norm = np.einsum("ni,ij,nj->n", forward[at - 1], move, ahead)
        counts += move * ((forward[at - 1] / norm[:, None]).T @ ahead)
    found = forward * backward
    return found / found.sum(1, keepdims=True), counts


@dataclass
class WordTagger:
    """A fitted field: labels, a weight for each feature bucket and label, and
    weights of moves between labels."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, features: np.ndarray, sentence: np.ndarray) -> np.ndarray:
        scores = sum(self.weights[features[:, i]] for i in range(features.shape[1]))
        return marginals(scores, self.transitions, sentence)[0]


def fit_tagger(texts: pa.Array, languages: list[str], passes: int = 4, group: int = 100) -> WordTagger:
    """Fit the field on whole documents in which every word has the document's
    language, by stochastic gradient steps with adaptive rates."""
    labels = sorted(set(languages))
    gold = np.array([labels.index(x) for x in languages])
    weights, squares = np.zeros((BUCKETS, len(labels)), np.float32), np.full((BUCKETS, len(labels)), 1e-3, np.float32)
    moves, move_squares = np.zeros((len(labels),) * 2), np.full((len(labels),) * 2, 1e-3)
    order = np.random.default_rng(1).permutation(len(texts))
    for _ in range(passes):
        for at in range(0, len(order), group):
            rows = order[at : at + group]
            for first, data, offsets in text_slices(pc.utf8_lower(texts.take(pa.array(rows)))):
                start, stop, row, sentence = sentences(data, offsets)
                if not len(start):
                    continue
                features = word_features(data, start, stop, sentence)
                label = gold[rows[first + row]]
                scores = sum(weights[features[:, i]] for i in range(features.shape[1]))
                found, counts = marginals(scores, moves, sentence)
                found[np.arange(len(label)), label] -= 1
                for k in range(len(labels)):
                    slope = np.bincount(features.ravel(), np.repeat(found[:, k], features.shape[1]), BUCKETS) / len(label)
                    squares[:, k] += slope**2
                    weights[:, k] -= 0.1 * slope / np.sqrt(squares[:, k])
                same = sentence[1:] == sentence[:-1]
                np.add.at(counts, (label[:-1][same], label[1:][same]), -1)
                move_squares += (counts / len(label)) ** 2
                moves -= 0.1 * counts / len(label) / np.sqrt(move_squares)
    return WordTagger(labels, weights, moves.astype(np.float32))


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row is kept from training: CRC-32 of the key as text leaves
    remainder ``part``.  A null key counts as held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(True))


def training_rows(docs: DataFrame, marked: DataFrame, key: str, text: str, most: int) -> pa.Table:
    """At most ``most`` documents of each label (text, label), picked by a hash
    of the key.  ``marked`` holds keys and labels.  Keys are picked first and,
    being few, sent to the scan of the texts."""
    pick = Window.partitionBy("label").orderBy(F.xxhash64("picked"), "picked")
    chosen = (marked.toDF("picked", "label").dropna().withColumn("label", F.col("label").cast("string")).distinct()
              .withColumn("n", F.row_number().over(pick)).filter(F.col("n") <= most).drop("n"))
    return (docs.select(F.col(key).alias("picked"), F.col(text).alias("text")).filter("text is not null")
            .join(F.broadcast(chosen), "picked").select("text", "label").toArrow())


def identify_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       parts: int = 5, part: int = 0, rows: int = ROWS_PER_LANGUAGE,
                       keep: list[str] | None = None) -> DataFrame:
    """Predict each document's language from the labels of its words.

    The field is fitted on at most ``rows`` documents of each language among
    those with a language whose key isn't :func:`held_out`, then labels every
    word of every document.  Returns key, ``held_out``, ``lang_pred`` (the
    label that most words are expected to have), ``score`` (its share) and
    ``shares`` (of all labels), plus the columns in ``keep``.  A text that is
    null or has no letter gets ``und`` with score 0, as do all texts if there
    is nothing to learn from.
    """
    spark = docs.sparkSession
    marked = docs.filter(~held_out(F.col(key), parts, part)).select(key, lang)
    sample = training_rows(docs, marked, key, text, rows)
    tagger = None
    if sample.num_rows:
        tagger = fit_tagger(sample["text"].combine_chunks(), sample["label"].to_pylist())
    model = spark.sparkContext.broadcast(tagger)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = model.value
        for batch in pieces(batches):
            column = batch.column("crf_text")
            labels, scores, shares = [], [], []
            has_letter = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_pylist()
            for first, data, offsets in text_slices(pc.utf8_lower(column)):
                n = len(offsets) - 1
                sums = np.zeros((n, len(tagger.labels) if tagger else 1))
                start, stop, row, sentence = sentences(data, offsets)
                if tagger and len(start):
                    found = tagger.tag(word_features(data, start, stop, sentence), sentence)
                    sums = np.stack([np.bincount(row, found[:, k], n) for k in range(found.shape[1])], 1)
                sums /= np.maximum(sums.sum(1, keepdims=True), 1e-9)
                for i, best in enumerate(sums.argmax(1)):
                    known = tagger is not None and has_letter[first + i]
                    labels.append(tagger.labels[best] if known else UNKNOWN)
                    scores.append(min(float(sums[i, best]), 1.0) if known else 0.0)
                    shares.append(list(zip(tagger.labels, sums[i].tolist(), strict=True)) if known else [])
            rest = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(labels, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                [*batch.schema.names[:-1], "lang_pred", "score", "shares"])

    ready = docs.select(F.col(key), held_out(F.col(key), parts, part).alias("held_out"),
                        *[F.col(c) for c in keep or []], F.col(text).alias("crf_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ready.schema.fields[:-1])
    return ready.mapInArrow(predict, f"{fields}, lang_pred string, score double, shares map<string,double>")
