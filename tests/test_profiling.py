"""Filing lags against sorted lags."""

from collections import defaultdict

from onsetkit.plans.profiling import arrival_lag_profile_job
from onsetkit.sources.tables import Tables


def test_lag_quantiles_are_near_their_ranks(spark, sf0001):
    lags = defaultdict(list)
    for r in Tables(spark, sf0001).chartevents.where("storetime is not null").collect():
        lags[r.itemid].append((r.storetime - r.charttime).total_seconds())
    found = arrival_lag_profile_job(spark, sf0001).collect()
    assert {r.itemid for r in found} == set(lags)
    for r in found:
        known = lags[r.itemid]
        assert (r.n, r.n_late) == (len(known), sum(x > 3600 for x in known))
        for share, lag in ((0.5, r.lag_p50), (0.99, r.lag_p99)):
            assert sum(x < lag for x in known) - 1 <= (share + 0.005) * r.n and sum(x <= lag for x in known) + 1 >= (share - 0.005) * r.n
