"""Plan shape: pruned scans, pruned archive partitions, no Python in the data path."""
from hostwatch.plans import access, ingest, metrics, reports, tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_anywhere(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    for df in [metrics.metrics_window_avg(spark, sf), access.server_error_bursts(spark, sf), metrics.disk_write_alerts(spark, sf), ingest.access_log_parse(spark, sf),
               ingest.collector_dispatch(spark, sf), reports.top_not_found_paths_daily(spark, sf),
               tables.metrics_keyed_upsert(spark, sf)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_the_payload(spark, data_dir):
    plan = _plan(metrics.metrics_window_avg(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<value:binary>" in plan or "struct<value:binary>" in plan
