import hashlib
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from meshwork.llm import exact_duplicates
from meshwork.operators.skew import hot_keys


def expected(rows):
    """``(doc_id, keep_id, group_size, text_sha256)`` of each row, by plain comparison."""
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[text or ""].append(doc_id)
    last = {t: max((i for i in group if i is not None), default=None) for t, group in ids.items()}
    return [(i, last[t or ""], len(ids[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]


def check(rows, found):
    def key(row):
        return str(row)

    assert sorted(((*r[:3], r["text_sha256"]) for r in found), key=key) == sorted(expected(rows), key=key)
    kept = [r["text_sha256"] for r in found if r["kept"]]
    assert sorted(kept) == sorted({r["text_sha256"] for r in found})
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


@pytest.fixture(scope="module")
def rows(prose, odd_rows):
    long = prose(50, 4000)
    near = [long, long[:9000] + "x" + long[9000:], long[:-1], long + " ", long.upper(), "a" * 40000, "a" * 40001]
    return odd_rows + [(100 + k, t) for k, t in enumerate(near * 2)] + [(200 + k, "many") for k in range(500)]


def test_equals_plain_comparison(spark, documents, rows):
    check(rows, exact_duplicates.exact_duplicates(documents(rows)).collect())
    assert exact_duplicates.exact_duplicates(documents([])).collect() == []


def test_chunks_that_share_a_name_are_told_apart(spark, documents, rows, monkeypatch):
    seeds = []

    def name(chunk, seed, real=exact_duplicates.chunk_name):
        seeds.append(seed)
        return real(F.substring(chunk, 1, 3) if seed == 0 else chunk, seed)

    monkeypatch.setattr(exact_duplicates, "chunk_name", name)
    check(rows, exact_duplicates.exact_duplicates(documents(rows)).collect())
    assert set(seeds) == {0, 1}


def test_many_groups_are_joined_without_a_broadcast(spark, documents, rows, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(exact_duplicates, "hot_keys", lambda df, key: hot_keys(df, key, least=10))
    check(rows, exact_duplicates.exact_duplicates(documents(rows)).collect())


def test_chunks_make_up_their_text(spark, documents, rows):
    parts = documents(rows).where("text IS NOT NULL").select("text", exact_duplicates.chunks(F.col("text")).alias("c"))
    for text, found in parts.collect():
        assert "".join(found) == text
        assert all(exact_duplicates.CHUNK < len(c) <= exact_duplicates.LONGEST + 2 for c in found[:-1])


def test_an_insertion_changes_few_chunks(spark, documents, prose):
    text = prose(51, 20000)
    (before,), (after,) = documents([(1, text), (2, "New. " + text)]).select(exact_duplicates.chunks(F.col("text"))).collect()
    assert len(set(after) - set(before)) < len(after) / 5


def test_stored_documents_match_the_sql(spark, sf_small):
    documents = f"'{os.path.join(sf_small, 'documents.parquet')}'"
    wanted = duckdb.sql(exact_duplicates.EXACT_DUPLICATES_SQL.replace("documents", documents)).fetchall()
    found = exact_duplicates.document_duplicates(spark, sf_small).collect()
    assert sorted(map(tuple, found)) == sorted(wanted)
