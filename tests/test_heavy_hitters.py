from ticketlake.operators.customers import heavy_hitters


def test_counts_stay_within_the_allowed_error_on_skewed_names(spark):
    name = "case when id % 10 = 0 then 'hot' when id % 80 = 1 then 'warm' when id % 7 = 2 then null else cast(id as string) end"
    rows = spark.range(400_000).selectExpr(f"{name} as CompanyName").repartition(8)
    found = {r.customer: r.estimated_rows for r in heavy_hitters(rows).collect()}
    true = {r.CompanyName: r["count"] for r in rows.where("CompanyName in ('hot', 'warm')").groupBy("CompanyName").count().collect()}
    assert set(found) == set(true)
    assert all(true[k] <= found[k] <= true[k] + 400 for k in true)
