"""BPE encoding and decoding with numpy merge rounds over many words at once.

Reads the JSON files of the ``tokenizers`` library for byte-level BPE with a
word-end mark and lower-cased text. Texts are split into words; the words that
a task has not met yet are merged together: their symbols stand in one flat
array, each round looks all neighbouring pairs up by binary search in the
sorted pair keys, and every word merges its pair of lowest rank.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meshwork.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
CACHE_WORDS = 1 << 19
#: Unicode versions agree on Latin, Greek and Cyrillic. Texts with anything
#: beyond are split by the library itself, which brings its own tables, as are
#: those with separators that only Python takes for white space.
ODD_LETTERS = regex.compile("[^\0-\x1b\x20-\u052f]")
NO_PAIR = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """Printable stand-in of each byte in byte-level vocabularies: itself where
    it is printable Latin-1, else the next code point from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary file's content."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(split)
        names = vocabulary | self.special
        tokens = [""] * (max(names.values()) + 1)
        for token, number in names.items():
            tokens[number] = token
        self.tokens = pa.array(tokens)
        end = model["end_of_word_suffix"]
        signs = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in signs], np.int64)
        self.final = np.array([vocabulary[s + end] for s in signs], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        merged = (vocabulary[a.removesuffix(end) + b] for a, b in pairs)
        self.merged = np.fromiter(merged, np.int64, len(pairs))
        #: Ids of parts of texts, as bytes. A blank marks special tokens.
        self.cache = {" " + t: np.int32(k).tobytes() for t, k in self.special.items()}
        self.library = Tokenizer.from_str(definition)

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of every word as 32-bit numbers; words are not empty."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.array([len(b) for b in raw])
        octets = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[octets]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[octets[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        out = [b""] * len(words)

        def settle(symbols: np.ndarray, owner: np.ndarray) -> None:
            starts = np.nonzero(np.diff(owner, prepend=-1))[0]
            flat = symbols.astype(np.int32).tobytes()
            places = (4 * np.append(starts, len(symbols))).tolist()
            for word, a, b in zip(owner[starts].tolist(), places, places[1:]):
                out[word] = flat[a:b]

        def ranks_at(places: np.ndarray) -> np.ndarray:
            """Ranks of the pairs that begin at ``places``."""
            after = np.minimum(places + 1, len(symbols) - 1)
            key = symbols[places] << 32 | symbols[after]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[found] == key) & (owner[places] == owner[after]) & (after > places)
            return np.where(known, self.ranks[found], NO_PAIR)

        rank = ranks_at(np.arange(len(symbols)))
        while len(symbols):
            starts = np.nonzero(np.diff(owner, prepend=-1))[0]
            lengths = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            if (ended := best == NO_PAIR).any():
                settle(symbols[ended], owner[ended])
                going = ~ended
                symbols, owner, rank, best = symbols[going], owner[going], rank[going], best[going]
                if not len(symbols):
                    break
            chosen = rank == best
            # In a run of overlapping equal pairs every other one merges.
            if (chosen[1:] & chosen[:-1]).any():
                place = np.arange(len(chosen))
                run_start = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), place, 0))
                chosen &= (place - run_start) % 2 == 0
            symbols[chosen] = self.merged[rank[chosen]]
            left = ~np.append(False, chosen[:-1])
            symbols, owner, rank, chosen = symbols[left], owner[left], rank[left], chosen[left]
            # Only pairs with a merged symbol have changed.
            changed = np.nonzero(chosen | np.append(chosen[1:], False))[0]
            rank[changed] = ranks_at(changed)
        return out

    def pieces_of(self, text: str) -> list[str]:
        """Parts of a text that white space and special tokens set off."""
        if ODD_LETTERS.search(text):
            normal = self.library.normalizer.normalize_str(text)
            return [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        # Single letters are lower-cased, so a final sigma stays a plain one.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split()

    def split(self, text: str) -> list[str]:
        if "<|" not in text:
            return self.pieces_of(text)
        parts: list[str] = []
        for k, part in enumerate(self.special_parts.split(text)):
            parts += [" " + part] if k % 2 else self.pieces_of(part)
        return parts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        cache = self.cache
        if len(cache) > CACHE_WORDS:
            cache.clear()
            cache.update((" " + t, np.int32(k).tobytes()) for t, k in self.special.items())
        split = [self.split(text) for text in texts]
        fresh = list(set().union(*split).difference(cache))
        if fresh:
            found = [self.words.findall(part) for part in fresh]
            words = list(set().union(*found))
            ids = dict(zip(words, self.merge(words)))
            cache.update((part, b"".join([ids[w] for w in own])) for part, own in zip(fresh, found))
        coded = [b"".join(map(cache.__getitem__, parts)) for parts in split]
        ends = np.cumsum([0, *map(len, coded)]) // 4
        return np.frombuffer(b"".join(coded), np.int32), ends

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Tokens joined by spaces, the form the vocabulary file asks for (it
        names no decoder)."""
        taken = self.tokens.take(ids.flatten())
        offsets = pa.array(np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, taken), " ")
        return pc.if_else(ids.is_valid(), joined, pa.scalar(None, pa.string()))


@lru_cache(2)
def worker_bpe(definition: str) -> WordBpe:
    """The worker's own coder, kept for its next tasks."""
    return WordBpe(definition)


def load(path: str) -> str:
    """Content of a vocabulary file on the machine that plans the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """Token ids of ``text``, an ``array<int>``; a null text has none."""
    definition = spark.sparkContext.broadcast(load(path or vocabulary_path()))

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        bpe = worker_bpe(definition.value)
        done = []
        for k in range(0, max(len(column), 1), 256):
            flat, ends = bpe.encode([t or "" for t in column[k : k + 256].to_pylist()])
            done.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))
        return pa.concat_arrays(done)

    return ids(text)


def decode(spark: SparkSession, ids: Column, path: str | None = None) -> Column:
    """Text of an array of token ids, special tokens included; null gives null."""
    definition = spark.sparkContext.broadcast(load(path or vocabulary_path()))

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        bpe = worker_bpe(definition.value)
        return pa.concat_arrays([bpe.decode(column[k : k + 256]) for k in range(0, max(len(column), 1), 256)])

    return text(ids)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and decoded text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    encoded = docs.select("doc_id", encode(spark, F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(spark, F.col("ids")), 256).alias("decoded_sha256"),
    )
