"""Benchmark passages in training documents, found by spaced-seed hashing.

A mask of ones and zeros slides over the words of benchmark and documents; the
words under its ones are hashed. A changed word under a zero leaves the hash as
it was, so passages meet in spite of substitutions. A hit fixes how passage and
document align, and all words of the passage are then compared in place. A
passage leaks if most of its words agree, or most of any ``WINDOW`` in a row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.batches import broadcast_if_small
from meshwork.operators.iterate import RoundTables
from meshwork.sources.tables import table_path

#: Each has five ones. Together they leave few runs of changes uncovered.
MASKS = ("11111", "1101011", "11001011")
SIMILARITY = 0.8
#: Neighbouring words of a benchmark text that count as a leak by themselves if
#: enough of them agree: 13 words quoted in a row do.
WINDOW = 16
#: Shorter benchmark texts must stand in a document word for word.
LEAST_WORDS = max(map(len, MASKS))
SEED_BYTES = 64
ITEM_BYTES = 1024


def words(text: Column) -> Column:
    """Lower-case words of a text: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def word_hashes(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def pair_hashes(hashes: Column) -> Column:
    """Hash of every word hash with the next one."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))


def seeds(hashes: Column, pairs: Column, masks: Sequence[str] = MASKS) -> Column:
    """Hashes of all ``masks`` at all positions, mask after mask, of a text's word
    hashes. Neighbouring ones of a mask are read as one of ``pairs``, its
    ``pair_hashes``. A mask that runs over the end hashes what is there."""

    def slide(mask: str) -> Column:
        ones = [(m.start(), pairs if len(m[0]) == 2 else hashes) for m in re.finditer("11?", mask)]
        return F.transform(hashes, lambda _, i: F.xxhash64(F.lit(int(mask, 2)), *(F.get(c, i + k) for k, c in ones)))

    return F.concat(*map(slide, masks))


def passages(benchmark: DataFrame) -> DataFrame:
    """Distinct benchmark texts with their words and smallest ``item_id``.
    Texts without words are left out."""
    return (
        benchmark.select("item_id", words(F.col("text")).alias("item_words"))
        .groupBy("item_words")
        .agg(F.min("item_id").alias("item_id"))
        .where(F.size("item_words") > 0)
        .withColumn("item", F.xxhash64("item_words"))
    )


def _item_seeds(items: DataFrame, masks: Sequence[str]) -> DataFrame:
    """``(seed, item, at)`` for each place in the benchmark texts where a mask fits."""
    length = F.get(F.array(*(F.lit(len(mask)) for mask in masks)), F.floor(F.col("pos") / F.col("n")).cast("int"))
    return (
        items.select("item", word_hashes(F.col("item_words")).alias("h"))
        .withColumn("pairs", pair_hashes(F.col("h")))
        .select("item", F.size("h").alias("n"), F.posexplode(seeds(F.col("h"), F.col("pairs"), masks)))
        .withColumn("at", F.col("pos") % F.col("n"))
        .where(F.col("at") + length <= F.col("n"))
        .select(F.col("col").alias("seed"), "item", "at")
        .distinct()
    )


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def leaked_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, item_id, start, matches, length)`` for each place in ``docs``
    where a benchmark text stands with at least ``similarity`` of its words, or
    of any ``WINDOW`` neighbouring ones; one of under ``LEAST_WORDS`` with all.

    ``matches`` counts the words of the whole text that agree. ``start`` counts words
    from 0 and is negative where the document begins inside the passage. Texts may be
    of any length. Null texts hold nothing; repeated rows and null ids are
    each judged by their own text.
    """
    spark = docs.sparkSession
    tables = RoundTables(spark, "leaks")
    items = tables.save("items", passages(benchmark))
    # A text with fewer words than a mask has ones is a seed as a whole.
    size, ones = F.size("item_words"), MASKS[0].count("1")
    brief = [row[0] for row in items.where(size < ones).select(size).distinct().collect()]
    known = _item_seeds(items.where(size >= ones), MASKS)
    for n in brief:
        known = known.unionByName(_item_seeds(items.where(size == n), ["1" * n]))
    known = tables.save("seeds", known)
    masks = [*MASKS, *("1" * n for n in brief)]
    known = broadcast_if_small(known, SEED_BYTES)
    texts = docs.select("doc_id", "text").withColumn("_key", F.xxhash64("doc_id", "text"))
    hashed = texts.select("_key", word_hashes(words(F.col("text"))).alias("h")).where(F.size("h") > 0)
    hashed = hashed.withColumn("pairs", pair_hashes(F.col("h")))
    hits = (
        hashed.select("_key", F.size("h").alias("_n"), F.posexplode(seeds(F.col("h"), F.col("pairs"), masks)).alias("pos", "seed"))
        .join(known, "seed")
        .select("_key", "item", (F.col("pos") % F.col("_n") - F.col("at")).alias("start"))
    )
    places = tables.save("places", hits.distinct())
    by_text = places.groupBy("_key").agg(F.collect_list(F.struct("item", "start")).alias("places"))
    # Each place has a row of its own before it meets the words of its benchmark text.
    placed = (
        texts.join(by_text, "_key")
        .select("doc_id", words(F.col("text")).alias("w"), F.explode("places").alias("place"))
        .select("doc_id", "w", "place.*")
        .join(broadcast_if_small(items, ITEM_BYTES), "item")
    )
    same = F.transform("item_words", lambda w, i: F.get("w", F.col("start") + i).eqNullSafe(w).cast("int"))
    matches, length = F.col("matches"), F.col("length")
    window = F.exists(
        F.sequence(F.lit(0), F.greatest(length - WINDOW, F.lit(0))),
        lambda k: _total(F.slice("same", k + 1, WINDOW)) >= WINDOW * similarity,
    )
    return (
        placed.select("doc_id", "item_id", "start", same.alias("same"))
        .withColumns({"matches": _total(F.col("same")), "length": F.size("same")})
        .where(
            F.when(length < LEAST_WORDS, matches == length).otherwise(
                (matches >= length * similarity) | ((matches >= WINDOW * similarity) & window)
            )
        )
        .select("doc_id", "item_id", "start", "matches", "length")
    )


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages that stand in the documents, one row for each place."""
    return leaked_passages(
        spark.read.parquet(table_path(data_dir, "documents")),
        spark.read.parquet(table_path(data_dir, "benchmark")),
    )
