"""Document quality from the text and from the site it comes from, by
hierarchical empirical Bayes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.language import held_out
from tidemark.session import stored

#: Labelled documents that the text classifier is fitted on, at most.
TRAINING_ROWS = 20_000


def text_features(text: Column) -> list[Column]:
    """Signs of prose or junk: length, shares of capitals, digits and other
    signs, word length, and shares of distinct words and lines."""
    n = F.length(text) + 1
    share = lambda others: F.length(F.regexp_replace(text, others, "")) / n
    words, lines = F.split(text, " "), F.split(text, "\n")
    basic = [F.log(n.cast("double")), share(r"[^A-ZÀ-Þ]+"), share(r"[^0-9]+"), share(r"[\p{L}\p{N}\s.,]+"),
             F.log(n / F.size(words)), F.size(F.array_distinct(words)) / F.size(words),
             F.size(F.array_distinct(lines)) / F.size(lines), F.log(F.size(lines) / n + 0.001)]
    return [c.cast("double") for c in basic]


def fit_text(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, scales and weights of a logistic model on features and squares."""
    if not len(y):
        return np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros(2 * x.shape[1] + 1)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    z = np.clip((x - mean) / scale, -5, 5)
    z = np.c_[z, z * z, np.ones(len(z))]
    w = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.eye(len(w)), z.T @ (p - y) + w)
        w -= np.clip(step, -2, 2)
    return mean, scale, w


def score_quality(docs: DataFrame, labels: DataFrame, site: list[str], key: str = "doc_id", text: str = "text",
                  label: str = "quality", parts: int = 4, part: int = 2, threshold: float = 0.5) -> DataFrame:
    """Score every document by its text and by its site.

    ``site`` names columns from host to path.  A text classifier, fitted on at
    most ``TRAINING_ROWS`` labelled documents that aren't held out, gives each
    document's own evidence.  Each level's mean is shrunk toward that of the
    level above, the less it has documents and the more alike sites are, and
    shifts the evidence of its documents.  Returns key, ``held_out``,
    ``text_score``, ``site_score``, ``score`` and ``keep`` (1 from
    ``threshold``).  A null text counts as empty; a null in a site column is a
    site of its own; labels with a null key or label are left out.
    """
    held = held_out(F.col(key), parts, part)
    levels = [f"site{i}" for i in range(len(site))]
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(F.col(key).alias("id"), held.alias("held_out"), F.array(*text_features(body)).alias("x"),
                              *[F.col(c).alias(a) for c, a in zip(site, levels, strict=True)]), "quality")
    known = labels.select(F.col(key).alias("id"), F.col(label).alias("y")).dropna()
    sample = (rows.filter(~F.col("held_out")).join(known, "id").select("id", "x", "y")
              .orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS).collect())
    width = len(text_features(body))
    mean, scale, w = fit_text(np.array([r.x for r in sample]).reshape(-1, width), np.array([float(r.y) for r in sample]))
    odds = F.lit(float(w[-1]))
    for i in range(width):
        z = F.greatest(F.least((F.col("x")[i] - float(mean[i])) / float(scale[i]), F.lit(5.0)), F.lit(-5.0))
        odds = odds + z * float(w[i]) + z * z * float(w[width + i])
    scored = rows.withColumn("text_score", 1 / (1 + F.exp(-odds))).drop("x")
    overall = scored.agg(F.avg("text_score"), F.var_pop("text_score")).first()
    middle, spread = float(overall[0] or 0.5), float(overall[1] or 0.0)

    above: Column = F.lit(middle)
    for depth in range(1, len(levels) + 1):
        own = levels[:depth]
        means = scored.groupBy(*own).agg(F.count(F.lit(1)).alias("n"), F.avg("text_score").alias("m"))
        # Variance between sites beyond what their sizes explain sets the pull.
        seen = means.agg(F.sum(F.col("n") * (F.col("m") - middle) ** 2) / F.sum("n"), F.count(F.lit(1)), F.sum("n")).first()
        between = max(float(seen[0] or 0) - spread * (seen[1] or 1) / (seen[2] or 1), 1e-6)
        pull = max(spread, 1e-6) / between
        names = [f"of{i}" for i in range(depth)]
        means = means.select(*[F.col(a).alias(b) for a, b in zip(own, names, strict=True)], "n", "m")
        same = F.lit(True)
        for a, b in zip(own, names, strict=True):
            same = same & F.col(a).eqNullSafe(F.col(b))
        scored = (scored.withColumn("above", above).join(means, same)
                  .withColumn("site_score", (F.col("n") * F.col("m") + pull * F.col("above")) / (F.col("n") + pull))
                  .drop("n", "m", "above", *names))
        above = F.col("site_score")
    logit = lambda p: F.log(F.greatest(p, F.lit(1e-9)) / F.greatest(1 - p, F.lit(1e-9)))
    score = 1 / (1 + F.exp(-(logit(F.col("text_score")) + logit(above) - logit(F.lit(middle)))))
    return (scored.withColumn("site_score", above).withColumn("score", score)
            .select(F.col("id").alias(key), "held_out", "text_score", "site_score", "score",
                    (F.col("score") >= threshold).cast("int").alias("keep")))
