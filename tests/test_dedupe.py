"""Keyed records are dealt out once and aggregated after that."""

from tabulo.operators.dedupe import distinct_by, with_copy_count


def test_rows_are_not_sorted_before_they_are_dealt_out(spark):
    rows = spark.createDataFrame([(i % 50, f"model {i % 50}", float(i % 50)) for i in range(80)], "run_id long, model string, mpg double")
    for found in (distinct_by(rows), with_copy_count(rows)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        above, below = plan.split("Exchange hashpartitioning(run_id")
        assert "Aggregate" in above and "Aggregate" not in below and "Sort" not in below
        assert sorted(r["run_id"] for r in found.collect()) == list(range(50))
    assert {r["run_id"]: r["copies"] for r in with_copy_count(rows).collect()} == {i: 1 + (i < 30) for i in range(50)}
