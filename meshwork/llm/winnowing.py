"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every run of ``GRAM`` words is hashed. Of each ``WINDOW`` consecutive hashes the
smallest is chosen, the rightmost of equal ones, and kept with its position.
Texts that share ``GRAM + WINDOW - 1`` words in a row share a chosen hash, and
runs shorter than ``GRAM`` words never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshwork.operators.iterate import RoundTables
from meshwork.sources.tables import table_path

GRAM = 4
WINDOW = 5
#: Documents whose ids lie in one stretch of this length are ordered together.
ID_STRETCH = 4096


def _runs(items: Column, length: int, combine) -> Column:
    """``combine`` over every ``length`` neighbours; one run if there are fewer."""
    runs = F.transform(items, lambda x, i: combine(x, *(F.get(items, i + k) for k in range(1, length))))
    count = F.when(F.size(items) == 0, 0).otherwise(F.greatest(F.size(items) - length + 1, F.lit(1)))
    return F.slice(runs, F.lit(1), count)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with ``name``: an array of ``(hash, position)`` of column ``text``.

    Words are separated by white space and positions count them from 0. A text
    of fewer than ``GRAM`` words has one hash of them all; one without words, or
    null, has none. A column called ``name`` is replaced.
    """
    kept = [c for c in docs.columns if c != name]
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), "")
    # A hash and its falling position share a number, so that the smallest
    # number of a window is the rightmost of its smallest hashes.
    ranked = F.transform(F.col("_grams"), lambda h, i: h.cast("bigint") * (1 << 31) - i)
    chosen = F.transform(
        F.array_distinct(_runs(F.col("_ranked"), WINDOW, F.least)),
        lambda v: F.struct(
            (-F.shiftright(-v, 31)).cast("int").alias("hash"),
            (-v).bitwiseAND(F.lit((1 << 31) - 1)).cast("int").alias("position"),
        ),
    )
    return (
        docs.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("_grams", _runs(F.col("_hashes"), GRAM, F.hash))
        .withColumn("_ranked", ranked)
        .select(*kept, chosen.alias(name))
    )


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two fingerprints' hashes, from 0 to 1 (Dice's measure);
    1 for two empty ones."""
    x, y = F.array_distinct(a["hash"]), F.array_distinct(b["hash"])
    total = F.size(x) + F.size(y)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(x, y)) / total)


def by_id_stretch(docs: DataFrame) -> DataFrame:
    """``docs`` dealt out by stretches of ``doc_id``, with ``_stretch`` and ``_copy``.

    The first row of each stretch is also copied to the end of the stretch
    before it (that of the first stretch to the last), so that every row finds
    its successor in its own stretch and no task orders more than
    ``ID_STRETCH`` rows. Ids must be unique and not null.
    """
    stretch = F.floor(F.col("doc_id") / ID_STRETCH)
    order = Window.orderBy("_own")
    firsts = docs.groupBy(stretch.alias("_own")).agg(F.min("doc_id").alias("_first"))
    last = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Saved, so that its true size decides how the texts are joined to it.
    copies = RoundTables(docs.sparkSession, "stretches").save(
        "firsts",
        firsts.select(
            "_first", F.coalesce(F.lag("_own").over(order), F.max("_own").over(last)).alias("_before")
        ),
    )
    own = F.struct(stretch.alias("_stretch"), F.lit(False).alias("_copy"))
    copy = F.struct(F.col("_before").alias("_stretch"), F.lit(True).alias("_copy"))
    places = F.when(F.col("_first").isNull(), F.array(own)).otherwise(F.array(own, copy))
    return (
        docs.join(copies, docs["doc_id"] == copies["_first"], "left")
        .select(*docs.columns, F.explode(places).alias("_place"))
        .select(*docs.columns, "_place.*")
        .repartition("_stretch")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of its edited text, whose last quarter
    is replaced by the beginning of the next document, with the likeness of the
    document to its edited text and to the next document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    ahead = Window.partitionBy("_stretch").orderBy("_copy", "doc_id")
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = (
        with_fingerprint(by_id_stretch(docs), "text", "marks")
        .withColumn("_next_text", F.lead("text").over(ahead))
        .withColumn("_next_marks", F.lead("marks").over(ahead))
        .where(~F.col("_copy"))
        .select(
            "doc_id",
            size.cast("bigint").alias("n_chars"),
            F.concat(F.substr("text", F.lit(1), size - cut), F.substr("_next_text", F.lit(1), cut)).alias("edited"),
            "marks",
            likeness(F.col("marks"), F.col("_next_marks")).alias("near_next"),
        )
    )
    listed = lambda marks: F.array_join(F.col(marks)["hash"].cast("array<string>"), " ")
    return with_fingerprint(edited, "edited", "edited_marks").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        listed("marks").alias("fingerprint"),
        listed("edited_marks").alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        "near_next",
    )
