"""How the words of each source of a language differ from the other sources'.

Every word that some documents of a language hold is a leaf of a binary tree, and
each source has such a tree of its counts. Equal subtrees are one node, whichever
tree they stand in, so the long stretches of words that a source never uses cost
nothing. Two sources are compared by walking both trees from the top at once;
each pair of nodes is priced once, however often it occurs.

Words are dealt out to blocks by their hash, a small tree for each source and
block. A task compares the sources of one block, and their prices add up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshwork.llm.batches import slices, texts
from meshwork.operators.iterate import RoundTables
from meshwork.sources.tables import table_path

#: Documents of a language that must hold a word for it to count.
LEAST_DOCUMENTS = 3
SMOOTHING = 1
SCALE = 1_000_000_000
#: Words reported for each source.
TOP_WORDS = 200
#: Counts that a task holds: one for each source and word of a block.
BLOCK_COUNTS = 1 << 20
#: Words that a task counts before it hands them on.
HELD_WORDS = 1 << 18
#: Bytes of words: ASCII letters in lower case and all bytes of other signs.
LETTERS = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b > 127 else 32 for b in range(256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word and documents that hold it, by language and source,
    summed up over as many documents as fit ``HELD_WORDS``."""
    total: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def flush() -> pa.RecordBatch:
        rows = [
            (lang, source, word, n, documents[word])
            for (lang, source), (words, documents) in total.items()
            for word, n in words.items()
        ]
        lang, source, word, n, documents = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string())]
            + [pa.array(word, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(documents, pa.int64())],
            names=["lang", "source", "word", "n", "documents"],
        )

    for batch in slices(batches):
        keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for key, text in zip(keys, texts(batch)):
            # Blanks of other scripts are letters here; bytes are split at ASCII ones alone.
            own = Counter(text.encode().translate(LETTERS).split())
            words, documents = total.setdefault(key, (Counter(), Counter()))
            before = len(words)
            words.update(own)
            documents.update(own.keys())
            held += len(words) - before
        if held > HELD_WORDS:
            yield flush()
            total, held = {}, 0
    if held:
        yield flush()


def word_counts(docs: DataFrame) -> DataFrame:
    """``(lang, word, counts)`` for each word that at least ``LEAST_DOCUMENTS``
    documents of its language hold; ``counts`` has ``source`` and ``n`` for each
    source that has the word."""
    return (
        docs.mapInArrow(_counted, "lang string, source string, word string, n bigint, documents bigint")
        .groupBy("lang", "source", "word")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .groupBy("lang", "word")
        .agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .drop("documents")
    )


def chances(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(SCALE * (counts + SMOOTHING) / total)`` by long division, three
    digits at a time, so that no number exceeds 64 bits."""
    whole, rest = np.divmod(counts + SMOOTHING, total)
    step = 1000
    for _ in range(3):
        digits, rest = np.divmod(rest * step, total)
        whole = whole * step + digits
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Trees:
    """Trees over the ``counts`` of one block, a row for each source and a column
    for each word. Equal subtrees of a level have the same number."""

    def __init__(self, counts: np.ndarray) -> None:
        depth = max(counts.shape[1] - 1, 0).bit_length()
        #: A count that no word has fills up the last level, and costs nothing.
        counts = np.pad(counts, ((0, 0), (0, (1 << depth) - counts.shape[1])), constant_values=-1)
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes = nodes.reshape(counts.shape)
        #: Left and right child of each node, for every level above the leaves.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        size = len(self.leaves)
        for _ in range(depth):
            pairs, nodes = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(counts), -1)
            self.levels.append(np.divmod(pairs, size))
            size = len(pairs)
        self.roots = nodes[:, 0]
        self.sizes = [len(self.leaves), *(len(left) for left, _ in self.levels)]

    def compare(self, a: int, b: int, total_a: int, total_b: int) -> tuple[int, int]:
        """Distances of tree ``a`` from tree ``b`` and of ``b`` from ``a``, summed
        over all words."""
        size = self.sizes[-1]
        pairs = self.roots[a : a + 1] * size + self.roots[b]
        back = []
        # Down: the distinct pairs of nodes of each level. Up: the price of each.
        for (left, right), below in zip(reversed(self.levels), reversed(self.sizes[:-1])):
            one, other = np.divmod(pairs, size)
            halves = np.concatenate([x[one] * below + x[other] for x in (left, right)])
            pairs, places = np.unique(halves, return_inverse=True)
            back.append(places.reshape(2, -1))
            size = below
        one, other = (self.leaves[x] for x in np.divmod(pairs, size))
        p, q = chances(one, total_a), chances(other, total_b)
        prices = np.where(one < 0, 0, np.stack([distance(p, q), distance(q, p)]))
        for left, right in reversed(back):
            prices = prices[:, left] + prices[:, right]
        return int(prices[0, 0]), int(prices[1, 0])


def _compared(block: pa.Table) -> pa.Table:
    """Distances between all sources of one language over one block of words, and
    the block's words that a source uses most above the language's average."""
    whole = block.filter(pc.is_null(block.column("word")))
    sources, totals = whole.column("source").to_pylist(), whole.column("n").to_numpy()
    seen = block.filter(pc.is_valid(block.column("word")))
    words = seen.column("word").combine_chunks().dictionary_encode()
    number = {s: k for k, s in enumerate(sources)}
    counts = np.zeros((len(sources), len(words.dictionary)), np.int64)
    rows = np.array([number[s] for s in seen.column("source").to_pylist()], np.int64)
    counts[rows, words.indices.to_numpy()] = seen.column("n").to_numpy()

    trees = Trees(counts)
    out: list[tuple[str, str, str, int]] = []
    for a in range(len(sources)):
        for b in range(a + 1, len(sources)):
            there, back = trees.compare(a, b, totals[a], totals[b])
            out += [(sources[a], "pair", sources[b], there), (sources[b], "pair", sources[a], back)]
    average = chances(counts.sum(0), whole.column("whole")[0].as_py())
    for k, source in enumerate(sources):
        used = np.flatnonzero(counts[k])
        p = chances(counts[k, used], totals[k])
        above = p > average[used]
        used, value = used[above], distance(p, average[used])[above]
        # A word behind that many better ones of its block can't be among the first of all.
        least = np.sort(value)[-TOP_WORDS] if len(value) > TOP_WORDS else 0
        best = value >= least
        items = words.dictionary.take(pa.array(used[best])).to_pylist()
        out += [(source, "term", item, v) for item, v in zip(items, value[best].tolist())]
    *named, value = zip(*out) if out else ((),) * 4
    lang = [block.column("lang")[0].as_py()] * len(out)
    columns = [pa.array(x, pa.string()) for x in (lang, *named)]
    return pa.table([*columns, pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """Each source's distance from every other source of its language, and the
    ``TOP_WORDS`` words that set it apart from the language as a whole.

    ``docs`` has ``text``, ``lang`` and ``source``, a null counting as the empty
    text. One row each: ``lang``, ``source``, ``part`` (``pair`` or ``term``),
    ``item`` (the other source, or a word), ``value`` and ``rank`` by it, ties by
    ``item``. A word's chance in a source is taken in billionths, and its distance
    from chance ``q`` is ``(p - q) ** 2 // q``. Sources without words take part;
    repeated rows count each; texts may be of any length; no rows give none.
    """
    tables = RoundTables(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    words = tables.save("words", word_counts(docs))
    seen = words.select("lang", "word", F.explode("counts").alias("count")).select("lang", "word", "count.*")
    language = Window.partitionBy("lang")
    kept = words.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    totals = seen.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = (
        docs.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .fillna(0, ["n", "kept"])
        .withColumns({"whole": F.sum("n").over(language), "sources": F.count(F.lit(1)).over(language)})
    )
    sizes = tables.save("sizes", sizes)
    counts = sizes.agg(F.max(F.col("sources") * F.col("kept"))).first()[0] or 0
    blocks = max(1, -(-counts // BLOCK_COUNTS))
    # Without words there is nothing to divide.
    sizes = sizes.select(
        "lang", "source", *(F.greatest(F.col(n) + SMOOTHING * F.col("kept"), F.lit(1)).alias(n) for n in ("n", "whole"))
    )
    # A row without a word tells every block the size of each source and of the language.
    everywhere = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = (
        seen.withColumn("block", F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int"))
        .unionByName(everywhere, allowMissingColumns=True)
        .groupBy("lang", "block")
        .applyInArrow(_compared, "lang string, source string, part string, item string, value bigint")
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_WORDS))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of each source differ from those of the others in its language."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
