"""The physical plans the KPI jobs are meant to have."""

import contextlib
import io

from chargepulse.plans import queries


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_flagship_plan_broadcasts_the_lookup_and_takes_top_k(spark, small_dir):
    p = plan(queries.top_provinces(spark, small_dir))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "TakeOrderedAndProject" in p
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_json_is_parsed_once_per_message(spark, small_dir):
    p = plan(queries.hourly_revenue(spark, small_dir), "extended")
    optimized = p.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("from_json") == 1


def test_validation_reads_fields_that_are_already_decoded(spark, small_dir):
    optimized = plan(queries.hourly_revenue(spark, small_dir), "extended").split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    rules = [line for line in optimized.splitlines() if "Filter" in line]
    assert rules and not any("regexp_extract" in line or "isValid" in line for line in rules)
