import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meshwork.llm import source_divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    """All rows of the report, word by word, for ``(text, lang, source)``."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ([x or "" for x in row] for row in rows):
        words = [w.translate(UPPER) for w in WORD.findall(text)]
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    found = []
    for lang, source in counts:
        kept = [w for w, n in documents[lang].items() if n >= 3]
        others = [s for other, s in counts if other == lang]
        whole = sum((counts[lang, s] for s in others), Counter())

        def chances(count):
            total = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + 1000000000 * (count[w] + 1) // total for w in kept}

        p = chances(counts[lang, source])
        for part in ("pair", "term"):
            if part == "pair":
                items = []
                for other in set(others) - {source}:
                    q = chances(counts[lang, other])
                    items.append((-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), other.encode()))
            else:
                q = chances(whole)
                items = [(-((p[w] - q[w]) ** 2 // q[w]), w.encode()) for w in kept if counts[lang, source][w] and p[w] > q[w]]
            items = sorted(items)[: None if part == "pair" else 200]
            found += [(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)]
    return sorted(found)


def check(spark, rows):
    docs = spark.createDataFrame([(*row, "x", 7) for row in rows], "text string, lang string, source string, word string, n int")
    found = source_divergence.source_divergence(docs).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, found)) == expected(rows)


@pytest.fixture(scope="module")
def rows(prose):
    rng = random.Random(1)
    rows = [
        (prose(k // 2, rng.randint(1, 300)), rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "b", "É", "日本", None]))
        for k in range(200)
    ]
    return rows + [
        (None, "en", "silent"), ("", "fr", "a"), ("1 2 [] {}", "fr", "b"), ("once", "es", "a"), ("日本's É\xa0x naïve ΣAbC-dEf_g", "en", "b"),
    ] * 3


def test_equals_a_comparison_word_by_word(spark, rows):
    check(spark, rows)
    check(spark, [])


def test_blocks_add_up(spark, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", 200)
    check(spark, rows)


def test_chances_of_huge_counts_are_exact():
    counts = np.array([0, 1, 10**12, 3 * 10**14, 10**15 - 1])
    total = 10**15 + 12345
    assert source_divergence.chances(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_equal_subtrees_are_one_node():
    counts = np.zeros((50, 4096), np.int64)
    counts[:, 17] = np.arange(50)
    trees = source_divergence.Trees(counts)
    # On each level one node without words, and one for each other source.
    assert trees.sizes == [50] * 13
