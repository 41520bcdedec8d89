"""Plan shapes: Python only in the model stage, pruned scans, no nested-loop range join."""

import re

import pytest

from supportlens.plans.registry import QUERIES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["enriched_tickets", "customer_scorecard", "speed_percentile", "approx_speed_percentile",
                                  "parse_ticket_replies", "meeting_records", "draft_outbox", "calendar_candidates",
                                  "weekly_sentiment", "ticket_data_issues"])
def test_no_python_outside_the_model_stage(spark, data_dir, name):
    plan = _plan(QUERIES[name](spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["calendar_candidates", "best_calendar_event", "meeting_participants", "enriched_tickets"])
def test_no_nested_loop_joins(spark, data_dir, name):
    plan = _plan(QUERIES[name](spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in LOOP_JOINS), name


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:,|$|\n)", plan, flags=re.M)


@pytest.mark.parametrize("name,absent", [("kpi_totals", ["transcript", "channel"]), ("ttc_seconds", ["transcript", "contact", "created"]),
                                         ("weekly_sentiment", ["transcript", "product_quality_reason"])])
def test_scans_read_only_the_columns_used(spark, data_dir, name, absent):
    schemas = _read_schemas(_plan(QUERIES[name](spark, f"{data_dir}/sf0.001")))
    assert schemas
    for schema in schemas:
        for col in absent:
            assert f"{col}:" not in schema, (name, schema)


def test_candidate_cap_is_applied_before_the_shuffle(spark, data_dir):
    df = QUERIES["calendar_candidates"](spark, f"{data_dir}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    assert "WindowGroupLimit" in _plan(df)
