"""Quality scores without labels: heuristics vote, a scorer learns from them.

Simple heuristics each call a text clean, junk, or abstain. Expectation
maximisation over all documents' votes estimates how often each heuristic is
right on clean texts and on each kind of junk, which turns a pattern of votes into
the probability that a text is clean (after Dawid and Skene, 1979). A heuristic
that no other bears out has no say. These probabilities
train a linear scorer on hashed word shapes, which also judges texts on which
the heuristics abstain or disagree.
"""

from __future__ import annotations

import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.batches import slices, texts
from meshwork.sources.tables import table_path

CLEAN, JUNK, ABSTAIN = 1, 0, 2
#: ASCII signs. All bytes of other scripts count as small letters.
SIGNS = string.punctuation.replace("_", "").encode()
#: Signs that prose seldom has.
ODD_SIGNS = bytes(set(SIGNS) - set(b".,;:!?'\"()-"))
CAPITALS = string.ascii_uppercase.encode()
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
LETTERS = re.compile(rb"[aA]+|0+")
KINDS = bytes(
    ord("0") if 48 <= b < 58 else ord("A") if 65 <= b < 91 else ord("a") if 97 <= b < 123 or b > 127 else b
    for b in range(256)
)
#: Measure of a text, value from which on it speaks for junk, and value up to
#: which it speaks for a clean text. Several look at the same flaw in their own
#: way, so that a flaw that one of them takes for granted is seen by others.
HEURISTICS = (
    ("signs for each character", 0.12, 0.05),
    ("signs that prose seldom has, for each character", 0.03, 0.005),
    ("characters other than letters and blanks", 0.15, 0.06),
    ("words without a letter or digit", 0.2, 0.03),
    ("words that end in two signs or more", 0.2, 0.02),
    ("words in capitals", 0.3, 0.1),
    ("capitals among the letters", 0.4, 0.15),
    ("words that repeat the word before them", 0.2, 0.02),
    ("pairs of words that occurred before", 0.5, 0.25),
    ("share of the commonest word", 0.3, 0.12),
)
#: Where an estimate starts: the chance that a heuristic calls a clean text clean,
#: a junk text of the kind that it looks for, and one of another kind.
START_CLEAN, START_OWN, START_OTHER = 0.95, 0.2, 0.7
#: Votes that the start still weighs as much as in the end.
PRIOR_VOTES = 2
#: Heuristics that must see a kind of junk to make it one.
WITNESSES = 2
SHAPES = 1024
CACHE_WORDS = 1 << 19
#: Bytes of a piece of a long word, such as a text without white space. Each has a shape.
PIECE = 40
#: Most documents that the scorer is fitted on.
MAX_EXAMPLES = 8000


def shape(kinds: bytes) -> bytes:
    """A word's kinds of bytes with each run of digits as ``0`` and each run of
    letters as ``a``, ``A`` (all capitals) or ``Aa``."""
    return LETTERS.sub(
        lambda m: b"0" if m[0][0] == 48 else b"A" if m[0].isupper() else b"a" if m[0].islower() else b"Aa", kinds
    )


class Reader:
    """Votes and hashed shapes of texts, remembering the kinds of words it has met."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[list[int], bool, bool, bool]] = {}

    def _word(self, kinds: bytes) -> tuple[list[int], bool, bool, bool]:
        found = self.known.get(kinds)
        if found is None:
            if len(self.known) > CACHE_WORDS:
                self.known.clear()
            keys = [
                zlib.crc32(shape(kinds[k : k + PIECE])) % (SHAPES - 1) for k in range(0, len(kinds), PIECE)
            ]
            bare = not any(c in kinds for c in b"0Aa")
            trailing = len(kinds) > 2 and not (kinds[-1:].isalnum() or kinds[-2:-1].isalnum())
            found = self.known[kinds] = (keys, kinds.isupper() and len(kinds) > 1, bare, trailing and not bare)
        return found

    def read(self, text: str) -> tuple[list[int], np.ndarray]:
        """The heuristics' votes, and how often each hashed shape occurs for each
        piece of a word; the last place counts repeats of the word before."""
        raw = text.encode("utf-8", "surrogatepass")
        words = raw.split()
        shares = np.zeros(SHAPES, np.float32)
        if not words:
            return [ABSTAIN] * len(HEURISTICS), shares
        size = len(words)
        pieces = capitals = bare = trailing = 0
        for kinds, n in Counter(raw.translate(KINDS).split()).items():
            keys, is_capital, is_bare, is_trailing = self._word(kinds)
            for key in keys:
                shares[key] += n
            pieces += n * len(keys)
            capitals += n * is_capital
            bare += n * is_bare
            trailing += n * is_trailing
        repeats = sum(map(eq, words, words[1:]))
        letters = len(raw.translate(None, NO_LETTERS))
        blanks = len(raw.translate(None, b" \t\n\r\x0b\x0c"))
        shares /= pieces
        shares[-1] = repeats / size
        measures = (
            (len(raw) - len(raw.translate(None, SIGNS))) / len(text),
            (len(raw) - len(raw.translate(None, ODD_SIGNS))) / len(text),
            1 - letters / blanks,
            bare / size,
            trailing / size,
            capitals / size,
            (len(raw) - len(raw.translate(None, CAPITALS))) / max(letters, 1),
            repeats / size,
            1 - len(set(zip(words, words[1:]))) / (size - 1) if size >= 20 else 0.3,
            max(Counter(words).values()) / size if size >= 20 else 0.2,
        )
        votes = [
            JUNK if x >= junk else CLEAN if x <= clean else ABSTAIN
            for x, (_, junk, clean) in zip(measures, HEURISTICS)
        ]
        return votes, shares


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a clean text for each row of ``votes``, seen ``counts`` times,
    and each heuristic's chance of voting clean on junk and on clean texts.

    Junk comes in kinds, at first one for each ``WITNESSES`` heuristics; a kind has its
    own chances of being called clean. All chances are estimated from the votes that are not
    abstentions. A kind on which fewer than ``WITNESSES`` heuristics mostly vote junk
    is put down to their errors and counts as clean. A heuristic is no witness if most
    of its votes for junk fall on such texts.
    """
    cast, says_clean = votes != ABSTAIN, votes == CLEAN
    size = votes.shape[1]
    own = list(combinations(range(size), WITNESSES))
    start = np.full((len(own) + 1, size), START_OTHER)
    start[0] = START_CLEAN
    for kind, seen_by in enumerate(own, 1):
        start[kind, list(seen_by)] = START_OWN
    chance, share = start, np.append(0.8, np.full(len(own), 0.2 / len(own)))
    for _ in range(rounds):
        logs = np.log(share) + says_clean @ np.log(chance).T + (cast & ~says_clean) @ np.log(1 - chance).T
        belief = np.exp(logs - logs.max(1, keepdims=True))
        belief /= belief.sum(1, keepdims=True)
        mass = (belief * counts[:, None]).T
        chance = (mass @ (cast & says_clean) + PRIOR_VOTES * start) / (mass @ cast + PRIOR_VOTES)
        share = (mass.sum(1) + 1) / (mass.sum() + len(share))
    borne_out = np.ones(size, bool)
    for _ in range(size):
        clean = ((chance < 0.5) & borne_out).sum(1) < WITNESSES
        junk_votes = mass @ (cast & ~says_clean)
        borne_out &= junk_votes[~clean].sum(0) >= junk_votes.sum(0) / 2
    masses = np.stack([mass[~clean].sum(0), mass[clean].sum(0)])
    accuracy = (masses @ (cast & says_clean) + 1) / (masses @ cast + 2)
    return belief[:, clean].sum(1), accuracy


def fit_scorer(shares: np.ndarray, clean: np.ndarray, steps: int = 300, rate: float = 0.1) -> np.ndarray:
    """Weights and bias of a logistic scorer for probabilities ``clean``, given in
    single precision like ``shares``."""
    inputs = np.sqrt(shares)
    weights, bias = np.zeros(SHAPES, np.float32), 0.0
    moment, spread = np.zeros(SHAPES + 1), np.zeros(SHAPES + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(inputs @ weights + bias))) - clean
        slope = np.append(inputs.T @ error / len(clean) + 1e-4 * weights, error.mean())
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        move = rate * moment / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        # A Python float keeps the products in single precision.
        weights, bias = (weights - move[:-1]).astype(np.float32), float(bias - move[-1])
    return np.append(weights, bias)


def _read_all(docs: DataFrame, with_shares: bool) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in slices(batches):
            read = [reader.read(t) for t in texts(batch)]
            columns = {"votes": pa.array(["".join(map(str, v)) for v, _ in read], pa.string())}
            if with_shares:
                columns["shares"] = pa.array([s.tobytes() for _, s in read], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("text").mapInArrow(rows, "votes string" + ", shares binary" * with_shares)


def fit(docs: DataFrame) -> np.ndarray:
    """Scorer for ``docs``. All documents vote; the scorer is fitted on at most
    ``MAX_EXAMPLES`` of them, those whose ids hash lowest. At most
    ``3 ** len(HEURISTICS)`` patterns of votes reach the driver."""
    patterns = _read_all(docs, False).groupBy("votes").count().collect()
    if not patterns:
        return np.zeros(SHAPES + 1)
    votes = np.array([[int(v) for v in row["votes"]] for row in patterns])
    belief, _ = estimate_accuracies(votes, np.array([row["count"] for row in patterns], float))
    clean = {row["votes"]: p for row, p in zip(patterns, belief)}
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"))
    chosen = docs.join(F.broadcast(ids.limit(MAX_EXAMPLES)), "doc_id", "left_semi")
    sample = _read_all(chosen, True).toArrow()
    if not sample.num_rows:
        return np.zeros(SHAPES + 1)
    shares = np.stack([np.frombuffer(s, np.float32) for s in sample.column("shares").to_pylist()])
    return fit_scorer(shares, np.array([clean[v] for v in sample.column("votes").to_pylist()], np.float32))


def scored(docs: DataFrame, scorer: np.ndarray) -> DataFrame:
    """``docs`` with ``quality`` from 0 (junk) to 1 (clean), replacing such a
    column. A null or empty text has no words to judge and scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def quality(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader()
        weights, bias = shared.value[:-1], shared.value[-1]
        for part in column:
            out = []
            for start in range(0, len(part), 256):
                for text in part[start : start + 256].to_pylist():
                    shares = reader.read(text or "")[1]
                    score = 1 / (1 + np.exp(-(np.sqrt(shares) @ weights + bias)))
                    out.append(float(score) if shares.any() else 0.0)
            yield pa.array(out, pa.float64())

    return docs.drop("quality").withColumn("quality", quality("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether to keep it."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return scored(docs, fit(docs)).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("keep"))
