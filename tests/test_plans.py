"""Physical plans: pruned scans, no Python evaluation, no cartesian joins, distributed top-k."""

from hotcube.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark, data_root):
    df = jobs.hotspots_sparse(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "TakeOrderedAndProject" in text
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.cell_counts(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "tpep_pickup_datetime" in text and "vendor_id" not in text and "fare_amount" not in text


def test_range_join_is_an_equi_join(spark, data_root):
    df = jobs.zone_point_counts(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_dense_cube_join_has_no_python(spark, data_root):
    text = plan_text(jobs.hotspots_dense(spark, f"{data_root}/sf0.001"))
    assert "Python" not in text and "CartesianProduct" not in text


def test_per_area_shuffles_carry_only_the_area_key(spark, data_root):
    import re

    text = plan_text(jobs.hotspots_by_study_area(spark, f"{data_root}/sf0.001"))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert keys and all("cell_size" not in k and "n_cells" not in k for k in keys)
