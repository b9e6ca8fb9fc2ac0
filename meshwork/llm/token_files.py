"""Token files: the ids of a corpus in document order, range-coded in blocks.

A file set is a Parquet table of segments. Each holds the ids of consecutive
documents as the blocks of ``range_coder`` (reset and checksummed one by one),
with the documents' ids and lengths beside them. Spark commits the files as a
whole, so a lost executor leaves no half-written segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshwork.llm.batches import slices, texts
from meshwork.llm.bpe import load, vocabulary_path, worker_bpe
from meshwork.llm.range_coder import decode, encode
from meshwork.session import new_work_dir
from meshwork.sources.tables import table_path

#: Ids after which a segment ends with the document at hand.
SEGMENT_IDS = 4 << 20
END_ID = 1


def write_tokens(docs: DataFrame, path: str, end_id: int = END_ID, vocabulary: str | None = None) -> None:
    """Write the token ids of ``docs`` in ascending ``doc_id`` order to ``path``.

    ``end_id`` follows each document; a null or empty text is that id alone.
    Null ids come first, and rows with the same id keep together.
    """
    definition = docs.sparkSession.sparkContext.broadcast(load(vocabulary or vocabulary_path()))
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ["part", "number", "n_ids", "doc_ids", "lengths", "data"]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(definition.value)
        part, number = TaskContext.get().partitionId(), 0
        names: list[pa.Array] = []
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            row = [[part], [number], [len(flat)]]
            many = [pa.concat_arrays(names), pa.array(np.concatenate(lengths).astype(np.int32))]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(m)], pa.int32()), m) for m in many]
            columns = [pa.array(c, t) for c, t in zip(row, (pa.int32(), pa.int32(), pa.int64()))]
            return pa.RecordBatch.from_arrays([*columns, *lists, pa.array([encode(flat)], pa.binary())], fields)

        for batch in slices(batches):
            flat, ends = bpe.encode(texts(batch))
            ids.append(np.insert(flat, ends[1:], end_id))
            lengths.append(np.diff(ends) + 1)
            names.append(batch.column("doc_id"))
            if sum(map(len, ids)) >= SEGMENT_IDS:
                yield segment()
                number += 1
                names, ids, lengths = [], [], []
        if ids:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(
        segments,
        f"part int, number int, n_ids bigint, doc_ids array<{kind}>, lengths array<int>, data binary",
    ).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of each document in the files: the number of ids
    before it, and its own as little-endian unsigned 32-bit numbers."""
    table = spark.read.parquet(path)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = table.select("part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    kind = table.schema["doc_ids"].dataType.elementType

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in slices(batches, 1):
            flat = decode(row.column("data")[0].as_py()).astype("<u4")
            ends = np.append(0, np.cumsum(row.column("lengths").flatten().to_numpy()))
            names, first = row.column("doc_ids").flatten(), row.column("first")[0].as_py()
            for k in range(0, len(names), 1024):
                stops = ends[k : k + 1025]
                own = [flat[a:b].tobytes() for a, b in zip(stops, stops[1:])]
                yield pa.RecordBatch.from_arrays(
                    [names[k : k + 1024], pa.array(first + stops[:-1]), pa.array(own, pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    return (
        table.join(starts, ["part", "number"])
        .select("first", "doc_ids", "lengths", "data")
        .mapInArrow(documents, f"doc_id {kind.simpleString()}, start bigint, ids binary")
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and report what the files give back."""
    path = f"{new_work_dir(spark, 'tokens')}/segments"
    write_tokens(spark.read.parquet(table_path(data_dir, "documents")), path)
    return read_tokens(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
