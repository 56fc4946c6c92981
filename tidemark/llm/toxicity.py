"""Toxicity by multiple-instance learning: sentences are scored, documents
are labelled."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import pieces, prefix_hash, sentences, span_hash, text_slices
from tidemark.llm.language import held_out, training_rows

BUCKETS = 1 << 18
#: Documents of each label that the model is fitted on, at most.
ROWS_PER_LABEL = 6000
#: Standard errors by which a word's shares must differ to count as a feature.
SURE = 3.8


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bucket, row and sentence of each word, and its first and last byte."""
    start, stop, row, sentence = sentences(data, offsets)
    bucket = (span_hash(prefix_hash(data), start, stop) >> np.uint64(46)).astype(np.int32)
    return bucket, row, sentence, start, stop


@dataclass
class SentenceScorer:
    """Weights of word buckets, a bias, and the line that turns the noisy-or
    of a document into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def sentence_scores(self, bucket: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        return _sigmoid(self.bias + np.bincount(sentence, self.weights[bucket], n))

    def document_scores(self, misses: np.ndarray) -> np.ndarray:
        """From the sum of log(1 - p) over the sentences of each document."""
        return _sigmoid(self.slope * _log_odds(misses) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_odds(misses: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(-np.expm1(misses), 1e-12)) - misses


def fit_scorer(texts: pa.Array, toxic: np.ndarray, steps: int = 150, decay: float = 1e-4) -> SentenceScorer:
    """Fit sentence scores whose noisy-or, the chance that at least one
    sentence is toxic, explains the labels of the documents."""
    buckets, rows, sentence, seen = [], [], [], 0
    for first, data, offsets in text_slices(pc.utf8_lower(texts)):
        b, r, s, *_ = words(data, offsets)
        if len(b):
            buckets.append(b), rows.append(first + r), sentence.append(seen + s)
            seen += int(s[-1]) + 1
    if not buckets:
        return SentenceScorer(np.zeros(BUCKETS, np.float32), -4.0)
    bucket, row, sentence = map(np.concatenate, (buckets, rows, sentence))
    owner = np.zeros(seen, np.int64)
    owner[sentence] = row
    # Keep words whose share of toxic and of clean documents differs by more
    # than chance among so many words would make it.
    pairs = np.unique(bucket.astype(np.int64) * len(texts) + row)
    ill, well = (np.bincount(pairs[toxic[pairs % len(texts)] == x] // len(texts), minlength=BUCKETS) for x in (1, 0))
    n_ill, n_well = max((toxic == 1).sum(), 1), max((toxic == 0).sum(), 1)
    common = (ill + well + 1) / (len(texts) + 2)
    used = np.abs(ill / n_ill - well / n_well) >= SURE * np.sqrt(common * (1 - common) * (1 / n_ill + 1 / n_well))
    bucket, row, sentence = bucket[used[bucket]], row[used[bucket]], sentence[used[bucket]]
    share = toxic.mean()
    weight = np.where(toxic == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) / len(toxic)
    weights, bias = np.zeros(BUCKETS), -5.0
    mean, square, bias_mean, bias_square = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0
    for step in range(1, steps + 1):
        p = _sigmoid(bias + np.bincount(sentence, weights[bucket], seen))
        misses = np.bincount(owner, np.log1p(-p), len(texts))
        q = -np.expm1(misses)
        # d loss / d logit of a sentence: p for clean documents, less what the
        # other sentences explain for toxic ones.
        pull = weight * np.where(toxic == 1, -np.exp(misses) / np.maximum(q, 1e-9), 1.0)
        slope_s = pull[owner] * p
        slope = np.bincount(bucket, slope_s[sentence], BUCKETS) + decay * weights
        rate = 0.2 * min(1.0, 2 * (1 - step / (steps + 1)))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        g = float(slope_s.sum())
        bias_mean, bias_square = 0.9 * bias_mean + 0.1 * g, 0.99 * bias_square + 0.01 * g * g
        bias -= rate * (bias_mean / (1 - 0.9**step)) / (np.sqrt(bias_square / (1 - 0.99**step)) + 1e-5)
    scorer = SentenceScorer(weights.astype(np.float32), bias)
    p = scorer.sentence_scores(bucket, sentence, seen)
    odds, (a, b) = _log_odds(np.bincount(owner, np.log1p(-p), len(texts))), (1.0, 0.0)
    for _ in range(50):  # Newton steps of a logistic line on the document's log odds
        q = _sigmoid(a * odds + b)
        v = q * (1 - q) + 1e-9
        hess = np.array([[(v * odds * odds).sum() + 1.0, (v * odds).sum()], [(v * odds).sum(), v.sum() + 1e-3]])
        da, db = np.linalg.solve(hess, [((q - toxic) * odds).sum() + (a - 1), (q - toxic).sum()])
        a, b = max(a - np.clip(da, -1, 1), 0.1), b - np.clip(db, -1, 1)
    scorer.slope, scorer.shift = float(a), float(b)
    return scorer


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", parts: int = 4, part: int = 2, rows: int = ROWS_PER_LABEL,
                   threshold: float = 0.3) -> DataFrame:
    """Score every document and find its worst sentence.

    Learns from at most ``rows`` documents of each label whose key isn't held
    out.  Returns key, ``held_out``, ``score``, ``predicted`` (1 from
    ``threshold``), and the worst sentence's ``sentence_score`` and
    ``sentence`` text, null if the text has no word.  A null or empty text has
    the score of a document in which nothing is toxic.  Rows of ``labels``
    with a null key or label are left out; of repeated keys, the highest label
    counts.
    """
    known = labels.groupBy(F.col(key).alias("labelled")).agg(F.max(label).alias("mark")).filter("mark is not null")
    marked = known.filter(~held_out(F.col("labelled"), parts, part)).select(F.col("labelled"), F.col("mark"))
    model = docs.sparkSession.sparkContext.broadcast(_fit(docs, marked, key, text, rows))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.value
        for batch in pieces(batches):
            column = batch.column("mil_text")
            score, worst, found = [], [], []
            for _, data, offsets in text_slices(pc.utf8_lower(column)):
                n = len(offsets) - 1
                bucket, row, sentence, start, stop = words(data, offsets)
                misses, best, where = np.zeros(n), np.full(n, np.nan), [None] * n
                if len(bucket):
                    first = np.flatnonzero(np.r_[True, sentence[1:] != sentence[:-1]])
                    last = np.r_[first[1:], len(sentence)] - 1
                    p = scorer.sentence_scores(bucket, sentence, len(first))
                    owner = row[first]
                    misses = np.bincount(owner, np.log1p(-p), n)
                    order = np.lexsort((np.arange(len(p)), -p, owner))
                    top = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
                    best[owner[top]] = p[top]
                    for i, s in zip(owner[top], top, strict=True):
                        where[i] = data[start[first[s]] : stop[last[s]]].tobytes().decode("utf-8", "replace")
                score.append(scorer.document_scores(misses)), worst.append(best), found.extend(where)
            score, worst = (np.concatenate(x) if x else np.zeros(0) for x in (score, worst))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= threshold).astype(np.int32)),
                 pa.array(worst, from_pandas=True), pa.array(found, pa.string())],
                [*batch.schema.names[:2], "score", "predicted", "sentence_score", "sentence"])

    ready = docs.select(F.col(key), held_out(F.col(key), parts, part).alias("held_out"), F.col(text).alias("mil_text"))
    return ready.mapInArrow(predict, f"`{key}` {ready.schema[0].dataType.simpleString()}, held_out boolean, "
                                     "score double, predicted int, sentence_score double, sentence string")


def _fit(docs: DataFrame, marked: DataFrame, key: str, text: str, rows: int) -> SentenceScorer:
    sample = training_rows(docs, marked, key, text, rows)
    toxic = np.array([int(x) for x in sample["label"].to_pylist()], float)
    return fit_scorer(sample["text"].combine_chunks() if len(toxic) else pa.array([], pa.string()), toxic)
