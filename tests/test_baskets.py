"""Products bought together, against a plain count over made-up baskets."""

from __future__ import annotations

import random

import pytest

from cadence.operators.baskets import bought_together, purchases


def made_up_baskets(seed: int) -> dict[str, set[str]]:
    rng = random.Random(seed)
    baskets = {f"u{k}": {f"p{int(rng.expovariate(0.08)):03}" for _ in range(rng.choice([1, 2, 6, 15]))} for k in range(60)}
    return baskets | {"all": {f"p{k:03}" for k in range(90)}, "most": {f"p{k:03}" for k in range(20, 100)}, "one": {"alone"}}


@pytest.mark.parametrize("basket", [0, 5, 1000])
def test_products_bought_together_match_a_plain_count(spark, basket):
    baskets = made_up_baskets(basket)
    buyers = {}
    for user, products in baskets.items():
        for p in products:
            buyers.setdefault(p, set()).add(user)
    expected = set()
    for a in buyers:
        both = [(len(buyers[a] & buyers[b]), len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]), b) for b in buyers if b != a]
        top = sorted((x for x in both if x[0]), key=lambda x: (-x[0], -x[1], x[2]))[:10]
        expected |= {(a, rank, b, n, overlap) for rank, (n, overlap, b) in enumerate(top, 1)}
    rows = spark.createDataFrame([(u, p) for u, ps in baskets.items() for p in ps], "user_id string, product_id string")
    found = [tuple(r) for r in bought_together(rows, basket=basket).collect()]
    assert len(found) == len(expected)
    assert set(found) == expected


def test_only_completed_purchases_count_once(spark):
    rows = [
        ("u", "p", "purchase", "completed"),
        ("u", "p", "purchase", "completed"),
        ("u", "q", "refund", "completed"),
        ("u", "r", "purchase", "pending"),
        (None, "p", "purchase", "completed"),
        ("u", None, "purchase", "completed"),
    ]
    made_up = spark.createDataFrame(rows, "user_id string, product_id string, transaction_type string, status string")
    assert [tuple(r) for r in purchases(made_up).collect()] == [("u", "p")]


def test_common_buyers_are_not_written_out_as_pairs(spark):
    # Made up: 30 users who all bought the same 40 products.
    rows = spark.range(30).selectExpr("concat('u', id) as user_id", "explode(transform(sequence(10, 49), x -> concat('p', x))) as product_id")
    found = bought_together(rows, n=3)
    assert "SortMergeJoin [user_id" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.n_both, r.overlap) for r in found.collect()} == {(30, 1.0)} and found.count() == 120
