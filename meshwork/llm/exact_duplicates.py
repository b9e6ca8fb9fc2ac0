"""Equal documents, found by comparing recipes of chunks instead of texts.

A text is cut where its own content says so: after the first sentence or line
that ends at least ``CHUNK`` characters on. Equal passages are therefore soon cut
alike, wherever they stand. Each chunk is named by a 128-bit hash, and a text by
the list of its chunks' names, its recipe. Only recipes are sorted into groups.
Then each distinct chunk of the grouped texts is moved once, to prove that no name
stands for two chunks; if one does, all are named anew under another seed. So
equal recipes mean equal texts. As long as the recipes of all groups fit a
broadcast, no text is moved for each of its copies.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.batches import BROADCAST_BYTES
from meshwork.operators.iterate import RoundTables
from meshwork.operators.skew import hot_keys, split_join
from meshwork.sources.tables import table_path

#: Least characters of a chunk, but for a text's last.
CHUNK = 1024
#: Most characters of a chunk, for texts without sentences or lines.
LONGEST = 16 * CHUNK
CUTS = rf"(?s).{{{CHUNK},{LONGEST}}}?(?:[.!?。！？।؟]\s|\n)|.{{1,{LONGEST}}}"


def chunks(text: Column) -> Column:
    """A text's chunks, in order and without gaps; none for an empty text."""
    return F.regexp_extract_all(text, F.lit(CUTS), F.lit(0))


def chunk_name(chunk: Column, seed: int) -> Column:
    """128-bit name of a chunk."""
    return F.struct(*(F.xxhash64(F.lit(k), chunk).alias(f"h{k % 2}") for k in (2 * seed, 2 * seed + 1)))


def _recipe(text: Column, seed: int) -> Column:
    return F.transform(chunks(text), lambda c: chunk_name(c, seed))


def _names_are_unique(docs: DataFrame, groups: DataFrame, seed: int) -> bool:
    """Whether no two chunks of the texts in ``groups`` have the same name."""
    parts = F.transform(chunks(F.col("text")), lambda c: F.struct(chunk_name(c, seed).alias("name"), c.alias("chunk")))
    named = (
        docs.select(parts.alias("parts"))
        .join(groups.select("recipe"), F.col("parts.name") == F.col("recipe"), "left_semi")
        .select(F.explode("parts").alias("part"))
        .groupBy("part.name", "part.chunk")
        .agg(F.count(F.lit(1)))
    )
    return named.groupBy("name").count().where("count > 1").isEmpty()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which of equal texts of ``docs`` (``doc_id, text``) stays, a row for each document.

    ``keep_id`` is the largest ``doc_id`` of its text, ``group_size`` the number of
    rows with this text, ``kept`` true for the row that stays, and ``text_sha256``
    the text's hash. Texts are equal if identical; a null text counts as empty. A
    null ``doc_id`` is less than any other. Of rows that repeat both text and id, one
    stays. Texts may be of any length; other columns are ignored.
    """
    tables = RoundTables(docs.sparkSession, "duplicates")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for seed in count():
        rows = docs.select("doc_id", F.sha2("text", 256).alias("text_sha256"), _recipe(F.col("text"), seed).alias("recipe"))
        rows = tables.save("rows", rows.withColumn("row", F.monotonically_increasing_id()))
        groups = rows.groupBy("recipe").agg(
            F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep")
        )
        groups = tables.save("groups", groups.where("group_size > 1"))
        size = groups.agg(F.coalesce(F.sum(64 + 32 * F.size("recipe")), F.lit(0))).first()[0]
        small = size <= BROADCAST_BYTES
        groups = F.broadcast(groups) if small else groups
        if _names_are_unique(docs, groups, seed):
            break
    if small:
        found = rows.join(groups, "recipe", "left")
    else:
        found = split_join(rows, groups, "recipe", hot_keys(rows, "recipe"), how="left")
    return found.select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


#: The same rows, for ids that are unique and not null.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of equal documents stays, a row for each document."""
    return exact_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
