"""Physical-plan shape: pruned scans, one pass over events, no Python in column logic, no nested loops."""

from conftest import data_dir
from logtide.plans import events, ingest
from logtide.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_scan_twice_and_stay_in_the_jvm(spark):
    p = plan(events.engineer_features(spark, data_dir("sf0.01")))
    assert p.count("FileScan parquet") == 2
    assert "EvalPython" not in p and "NestedLoop" not in p and "CartesianProduct" not in p
    # the aggregate side reads only the columns it needs
    assert "FileScan parquet [timestamp" in p and "status_code" in p


def test_geo_lookup_is_an_equi_join(spark):
    p = plan(events.geo_enrich(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in p and "NestedLoop" not in p


def test_contract_rules_are_jvm_expressions(spark):
    p = plan(ingest.validate_contract(spark, data_dir("sf0.01")))
    # the only Python step is the payload parser; the rules themselves are built-in expressions
    assert p.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in p
