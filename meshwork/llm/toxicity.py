"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning (Kiryo et al., 2017): the risk on
toxic examples and on unlabelled text, corrected by the share of toxic texts,
estimates the risk that full labels would give. A step that would push the
estimated risk on clean text below zero is taken back instead, which keeps the
model from fitting the examples themselves.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.batches import slices, texts
from meshwork.sources.tables import table_path

BITS = 18
WORDS = re.compile(r"\w+")
#: Words whose weights a task remembers. Most have none, so that they take about 15 MB.
CACHE_WORDS = 1 << 17
#: Most examples of each kind that a fit takes, whatever the corpus holds.
MAX_TOXIC = 4000
MAX_UNLABELLED = 8000


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of a word: itself and, so that a stem shows in words
    that were never seen, its first four and five letters."""
    parts = {f"={word}", f"4{word[:4]}", f"5{word[:5]}"}
    return tuple(zlib.crc32(p.encode("utf-8", "surrogatepass")) & ((1 << BITS) - 1) for p in parts)


def text_features(text: str) -> np.ndarray:
    """Features that occur in a text, each once."""
    words = set(WORDS.findall(text.lower()))
    return np.array(sorted({f for w in words for f in word_features(w)}), np.int32)


@dataclass(frozen=True)
class Model:
    """Weights by hashed feature; each counts once in a text."""

    bias: float
    weights: dict[int, float]

    def scores(self, batch: list[str], cache: dict[str, tuple[int, ...]]) -> list[float]:
        out = []
        for text in batch:
            if len(cache) > CACHE_WORDS:
                cache.clear()
            total = self.bias
            seen: set[int] = set()
            for word in set(WORDS.findall(text.lower())):
                hit = cache.get(word)
                if hit is None:
                    hit = cache[word] = tuple(f for f in word_features(word) if f in self.weights)
                if hit:
                    seen.update(hit)
            total += sum(self.weights[f] for f in sorted(seen))
            out.append(float(1 / (1 + np.exp(-np.clip(total, -30, 30)))))
        return out


def fit_positive_unlabelled(
    positive: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    steps: int = 250,
    rate: float = 0.05,
    sparsity: float = 0.1,
    min_texts: int = 4,
) -> Model:
    """Linear model that minimises the non-negative risk with the logistic loss.

    ``prior`` is the share of toxic texts in unlabelled ones. Only features
    of at least ``min_texts`` toxic examples get a weight. An L1 penalty clears
    those that chance explains; it is ``sparsity`` times the noise that the
    number of toxic examples leaves in the risk. Without examples of either
    kind every text scores the prior.
    """
    prior = min(max(prior, 1e-3), 0.999)
    start = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return Model(start, {})
    counts = np.bincount(np.concatenate(positive), minlength=1 << BITS)
    kept = np.nonzero(counts >= min_texts)[0]
    column = np.full(1 << BITS, -1, np.int64)
    column[kept] = np.arange(len(kept))

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        columns = [c[c >= 0] for c in (column[r] for r in rows)]
        return np.repeat(np.arange(len(rows)), [len(c) for c in columns]), np.concatenate(columns)

    (p_row, p_col), (u_row, u_col) = matrix(positive), matrix(unlabelled)
    n_p, n_u, size = len(positive), len(unlabelled), len(kept)
    penalty = sparsity * prior / np.sqrt(n_p)
    weights, bias = np.zeros(size), start
    moment, spread = np.zeros(size + 1), np.zeros(size + 1)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    softplus = lambda x: np.logaddexp(0, x)
    for step in range(1, steps + 1):
        g_p = bias + np.bincount(p_row, weights[p_col], n_p)
        g_u = bias + np.bincount(u_row, weights[u_col], n_u)
        clean_risk = softplus(g_u).mean() - prior * softplus(g_p).mean()
        d_u, d_p = sigmoid(g_u) / n_u, -prior * sigmoid(g_p) / n_p
        if clean_risk < 0:
            d_u, d_p = -d_u, -d_p
        else:
            d_p = d_p - prior * sigmoid(-g_p) / n_p
        slope = np.bincount(p_col, d_p[p_row], size) + np.bincount(u_col, d_u[u_row], size)
        slope = np.append(slope, d_p.sum() + d_u.sum())
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        pace = rate / (np.sqrt(spread / (1 - 0.999**step)) + 1e-6)
        move = pace * moment / (1 - 0.9**step)
        weights = weights - move[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace[:-1] * penalty, 0)
        bias -= move[-1]
    used = np.nonzero(np.abs(weights) > 1e-3)[0]
    return Model(float(bias), {int(kept[k]): float(weights[k]) for k in used})


def _features_of(docs: DataFrame, ids: DataFrame) -> list[np.ndarray]:
    """Features of the documents named in ``ids``, a table of bounded size."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([text_features(t) for t in texts(batch)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([found], ["features"])

    chosen = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    table = chosen.mapInArrow(rows, "features array<int>").toArrow()
    return [np.asarray(f.values, np.int32) for f in table.column("features").combine_chunks()]


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Takes at most ``MAX_TOXIC`` toxic and ``MAX_UNLABELLED`` other documents,
    those whose ids hash lowest, so a rerun takes the same. The share of toxic
    texts comes from all labels. A document with conflicting labels is toxic;
    null labels and ids are left out.
    """
    marked = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    share = marked.agg(F.avg("toxic")).first()[0]
    order = F.xxhash64("doc_id")
    toxic = marked.where("toxic = 1").orderBy(order).limit(MAX_TOXIC).select("doc_id")
    other = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id")
        .orderBy(F.xxhash64("doc_id", F.lit("unlabelled")))
        .limit(MAX_UNLABELLED)
    )
    return fit_positive_unlabelled(_features_of(docs, toxic), _features_of(docs, other), share or 0.0)


def scored(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``column`` (replacing such a column). A
    null or empty text scores like one without any toxic word; all of a long one counts."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache: dict[str, tuple[int, ...]] = {}
        for part in parts:
            out = []
            for start in range(0, len(part), 256):
                out += shared.value.scores([t or "" for t in part[start : start + 256].to_pylist()], cache)
            yield pa.array(out, pa.float64())

    return docs.withColumn(column, score("text"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no fit may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learned(spark: SparkSession, docs: DataFrame, data_dir: str) -> Model:
    """Model fitted on the labels and documents outside the held-out fifth."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
    seen = ~held_out(F.col("doc_id"))
    return fit(docs.select("doc_id", "text").where(seen), labels.where(seen))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return scored(docs, learned(spark, docs, data_dir)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
