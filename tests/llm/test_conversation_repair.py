"""Repairs against a search over all edits. All turns are made up for the tests."""

import random
from collections import defaultdict

import pytest

from meshwork.llm import conversation_repair
from tests.llm.conversation_reference import report

SCHEMA = "conv_id long, turn long, role string, text string, at string, edit int, part string"


def turns_of(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA)


def check(spark, rows, ids=()):
    wanted = defaultdict(list, {k: [] for k in ids})
    for conv_id, turn, role, text in rows:
        wanted[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    names = spark.createDataFrame([(k,) for k in wanted], "conv_id long")
    found = conversation_repair.repair_report(turns_of(spark, rows), names.union(names)).collect()
    assert len(found) == len(wanted)
    assert {r[0]: tuple(r)[1:] for r in found} == {k: report(v) for k, v in wanted.items()}


def random_rows(seed, conversations, most):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["", None, " \n", "Same.", "Broken", "é!  ", "日本 ?\x0b", "...x"]
    return [
        (k, rng.choice([None, *range(6)]), rng.choice(roles), rng.choice([*texts, f"{rng.random()}.", f"{rng.random()}."]))
        for k in range(conversations)
        for _ in range(rng.randint(1, most))
    ]


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    check(spark, random_rows(1, 400, 9), ids=[1000, 1001])


def test_odd_turns(spark):
    check(spark, [(None, None, None, None), (None, 1, "user", "Hi."), (1, 5, "user", "a" * 100000), (1, 5, "user", "a" * 100000)])
    check(spark, [], ids=[3])
    assert conversation_repair.repaired_turns(turns_of(spark, [])).collect() == []


@pytest.fixture()
def many_parts(spark):
    """Sorted turns stay in as many parts as the session has shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_conversation_that_holds_most_turns_is_spread(spark, many_parts):
    rng = random.Random(2)
    rows = random_rows(3, 20, 5)
    rows += [(7, k, rng.choice(["user", "assistant"]), rng.choice([f"{k}.", f"{k}.", f"{k}", "Same."])) for k in range(600)]
    check(spark, rows)
    done = conversation_repair.repaired_turns(turns_of(spark, rows)).where("conv_id = 7")
    # The upper bits of a place number the part.
    assert done.selectExpr("shiftright(at, 33) part").distinct().count() > 3
