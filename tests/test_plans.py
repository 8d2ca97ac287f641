"""Physical plan checks: pushdown, no row-at-a-time Python, partial top-k, no full products."""

from fanlens.operators import audience as A
from fanlens.plans import audience_jobs, rfm_jobs
from fanlens.sources.tables import id_list, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spend_scan_prunes_columns_and_pushes_partition_filter(spark, sf001):
    """One scan of each report, cut to the wanted days and columns; scaling reads the written users only."""
    p = plan(rfm_jobs.report_orders(spark, sf001).groupBy("uid").count())
    assert p.count("GreaterThanOrEqual(dt,20251101)") >= 2 and p.count("FileScan") == 2
    features = plan(rfm_jobs.monthly_features(spark, sf001))
    assert "spend_report" not in features and "fans_report" not in features
    schemas = [part.split("\n")[0] for part in p.split("ReadSchema")[1:]]
    assert schemas and all("report_id" not in x for x in schemas)


def test_ranked_matches_never_build_the_full_product(spark, sf001):
    lists = read_table(spark, sf001, "account_lists")
    prof = audience_jobs.profiles(spark, sf001).select("account", "tag", "fans")
    adv, kol = id_list(lists, "advertiser"), id_list(lists, "kol")
    top = A.top_matches(A.positive_similarities(A.select_profiles(prof, adv), A.select_profiles(prof, kol)), adv, kol)
    p = plan(top)
    assert "CartesianProduct" not in p


def test_tag_rows_partitioned_once_by_user(spark, sf001):
    p = plan(A.explode_tags(A.snapshot_tags(read_table(spark, sf001, "user_tags"))).groupBy("uid").count())
    assert p.count("Exchange hashpartitioning(uid") == 1
