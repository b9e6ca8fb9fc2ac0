"""Near-duplicate documents by SimHash, compared in bit planes.

Two fingerprints within two bits of each other agree on at least six of their
eight bytes. Each distinct fingerprint is therefore filed under all 28 choices
of six bytes, and only fingerprints of one file are compared. A file's members
differ in two bytes at most, so it never holds more than 65,536 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.batches import slices, texts
from meshwork.operators.components import component_labels
from meshwork.operators.iterate import RoundTables
from meshwork.sources.tables import table_path

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Pairs of bytes that may differ, and the mask of the other six.
OPEN_BYTES = list(combinations(range(8), 2))
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's shingles of ``words`` words, repeats included."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(tokens) - words, 0)
    spans = zip(starts[: last + 1].tolist(), ends[min(words, len(tokens)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[k : k + SHINGLES_AT_ONCE].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, simhash)`` of every document; a null text counts as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = pa.array([fingerprint(t, words) for t in texts(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), marks], ["doc_id", "simhash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, simhash bigint")


def close_pairs(low: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(a, b)``, ``a < b``, of members of one file within ``radius`` bits.

    ``low`` holds the 16 open bits of the members, file after file; ``sizes``
    the files' member counts. Members stand in blocks of 64, one machine word
    for each bit plane. A member is compared with a whole block at a time:
    carry-save counters add up the differing planes, and a comparison is
    dropped as soon as all 64 distances exceed the radius.
    """
    files = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    within = np.arange(len(low)) - first[files]
    blocks = (sizes + 63) // 64
    first_block = np.cumsum(blocks) - blocks
    home, lane = first_block[files] + within // 64, (within % 64).astype(np.uint64)
    planes = np.zeros((16, int(blocks.sum())), np.uint64)
    for bit in range(16):
        np.bitwise_or.at(planes[bit], home, ((low >> bit) & 1).astype(np.uint64) << lane)
    used = np.zeros(planes.shape[1], np.uint64)
    np.bitwise_or.at(used, home, np.uint64(1) << lane)

    # Each member meets its own block and the later ones of its file.
    meets = first_block[files] + blocks[files] - home
    total = np.cumsum(meets)
    left, right = [], []
    begin = 0
    while begin < len(low):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
        member = np.repeat(np.arange(begin, end), meets[begin:end])
        offset = np.arange(len(member)) - np.repeat(total[begin:end] - meets[begin:end] - done, meets[begin:end])
        block = home[member] + offset
        counters = [np.zeros(len(member), np.uint64) for _ in range(2)]
        over = ~used[block]
        for bit in range(16):
            differ = planes[bit, block] ^ -((low[member] >> bit) & 1).astype(np.uint64)
            carry = counters[0] & differ
            counters[0] ^= differ
            over |= counters[1] & carry
            counters[1] ^= carry
            far = over | (counters[1] & counters[0]) if radius == 2 else over
            if bit % 4 == 3:
                alive = far != ~np.uint64(0)
                member, block, over = member[alive], block[alive], over[alive]
                counters = [c[alive] for c in counters]
                far = far[alive]
        near = ~far
        row, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        other = first[files[member[row]]] + (block[row] - first_block[files[member[row]]]) * 64 + bit
        keep = other > member[row]
        left.append(member[row][keep])
        right.append(other[keep])
        begin = end
    return np.concatenate(left or [np.zeros(0, int)]), np.concatenate(right or [np.zeros(0, int)])


def join_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``size`` positions reaches over the links."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_links(marks: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(src, dst)`` that join all distinct ``simhash`` values within
    ``radius`` (at most 2) bits. A file gives each connected set one link for
    every member but its first, not all pairs."""
    if radius != 2:
        raise ValueError("files of six equal bytes find distances of up to 2 bits")

    def filed(open_bytes: tuple[int, int], number: int) -> F.Column:
        a, b = open_bytes
        mask = ~((0xFF << 8 * a) | (0xFF << 8 * b)) & 0xFFFFFFFFFFFFFFFF
        mask -= (mask >> 63) << 64
        byte = lambda k: F.shiftrightunsigned("simhash", 8 * k).bitwiseAND(F.lit(0xFF))
        return F.struct(
            F.lit(number).cast("byte").alias("open"),
            F.col("simhash").bitwiseAND(F.lit(mask)).alias("rest"),
            (byte(a) + byte(b) * 256).cast("int").alias("low"),
        )

    keys = F.array(*(filed(pair, k) for k, pair in enumerate(OPEN_BYTES)))
    files = (
        marks.select(F.explode(keys).alias("file"))
        .select("file.*")
        .groupBy("open", "rest")
        .agg(F.collect_list("low").alias("low"))
        .where(F.size("low") > 1)
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            lows = batch.column("low")
            sizes = np.diff(lows.offsets.to_numpy())
            low = lows.flatten().to_numpy().astype(np.int64)
            left, right = close_pairs(low, sizes, radius)
            label = join_labels(len(low), left, right)
            row = np.repeat(np.arange(len(sizes)), sizes)
            pairs = np.array(OPEN_BYTES)[batch.column("open").to_numpy()[row]].astype(np.uint64) * np.uint64(8)
            rest = batch.column("rest").to_numpy()[row].view(np.uint64)
            low = low.astype(np.uint64)
            full = rest | (low & np.uint64(0xFF)) << pairs[:, 0] | (low >> np.uint64(8)) << pairs[:, 1]
            moved = np.nonzero(label != np.arange(len(label)))[0]
            ends = [full[moved].view(np.int64), full[label[moved]].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["src", "dst"])

    return files.mapInArrow(links, "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, simhash, component_id)`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Equal
    fingerprints are merged before anything is compared, and documents
    without words share fingerprint 0. A group whose ids are all null has a
    null ``component_id``. An empty table gives an empty result.
    """
    tables = RoundTables(docs.sparkSession, "simhash")
    marked = tables.save("marked", fingerprints(docs, words))
    marks = tables.save(
        "marks", marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    )
    groups = component_labels(tables.save("links", near_links(marks, radius)))
    grouped = marks.join(groups.withColumnRenamed("id", "simhash"), "simhash", "left").withColumn(
        "label", F.coalesce("label", "simhash")
    )
    firsts = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    of_mark = tables.save(
        "components", grouped.join(firsts, "label").select("simhash", "component_id")
    )
    return marked.join(of_mark, "simhash").select("doc_id", "simhash", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
