"""Queries without an exact answer, checked by the bounds they promise."""

import bisect
from collections import defaultdict

import pytest

from strata.plans import analytics, landing, medallion, model, quality, steps


@pytest.fixture(scope="module")
def gold(spark, sf001):
    return medallion.gold_table(spark, sf001)


def test_distinct_customer_estimates_within_bounds(gold):
    est = {r.countryOrig: (r.customers_estimate, r.transactions)
           for r in analytics.approx_distinct_customers_by_country_report(gold).collect()}
    exact = defaultdict(set)
    count = defaultdict(int)
    for r in gold.select("countryOrig", "customer_id").collect():
        exact[r.countryOrig].add(r.customer_id)
        count[r.countryOrig] += 1
    assert set(est) == set(exact)
    close = 0
    for code, (e, n) in est.items():
        x = len(exact[code])
        assert n == count[code]
        assert abs(e - x) <= max(2, 0.10 * x)
        close += abs(e - x) <= max(1, 0.05 * x)
    assert close >= 0.95 * len(est)


def test_amount_quantiles_within_rank_error(spark, sf001):
    silver = steps.silver_transactions(spark, sf001)
    amounts = defaultdict(list)
    for r in silver.select("type", "amount").collect():
        if r.amount is not None:
            amounts[r.type].append(r.amount)
    for r in analytics.amount_quantiles_by_type_report(silver).collect():
        values = sorted(amounts[r.type])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            rank = bisect.bisect_right(values, v)
            assert (q - 0.01) * n <= rank <= (q + 0.01) * n + 1


def auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    neg.sort()
    wins = 0.0
    for s in pos:
        lo = bisect.bisect_left(neg, s)
        hi = bisect.bisect_right(neg, s)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_fraud_model_ranks_held_out_rows(spark, gold, scratch):
    scored = model.train_and_score(gold, f"{scratch}/model").collect()
    held = gold.where(model.is_holdout()).count()
    assert len(scored) == held
    assert all(0.0 <= r.score <= 1.0 for r in scored)
    assert all(r.id % 5 == 0 for r in scored)
    assert auc([(r.score, r.is_fraud) for r in scored]) >= 0.85


def test_odd_tables_run_through_the_flow(spark, data_root):
    odd = f"{data_root}/odd"
    g = medallion.gold_table(spark, odd)
    assert g.count() > 0
    assert quality.cleaning_loss_report(spark, odd).count() == 4
    assert landing.malformed_json_quarantine(spark, odd).count() >= 0
    assert quality.duplicate_delivery_report(spark, odd).where("deliveries < 2").count() == 0
