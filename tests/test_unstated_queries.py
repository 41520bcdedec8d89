"""Queries without a reference statement, checked against brute-force versions on the sf0.01 tables."""

from collections import defaultdict

from supportlens.plans.registry import QUERIES


def test_approx_quantiles_respect_the_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    weeks = {r["ticket_id"]: r["week"] for r in QUERIES["ticket_weeks"](spark, root).collect()}
    secs = {r["ticket_id"]: r["ttc_seconds"] for r in QUERIES["ttc_seconds"](spark, root).collect()}
    per_week = defaultdict(list)
    for tid, w in weeks.items():
        if w is not None and secs.get(tid) is not None:
            per_week[w].append(secs[tid])
    got = {r["week"]: r for r in QUERIES["approx_ttc_quantiles"](spark, root).collect()}
    assert set(got) == set(per_week)
    for week, values in per_week.items():
        values.sort()
        n = len(values)
        row = got[week]
        assert row["timed_tickets"] == n and row["p50_hours"] <= row["p90_hours"]
        for q, col in [(0.5, "p50_hours"), (0.9, "p90_hours")]:
            v = round(row[col] * 3600)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (week, q)


def test_approx_percentile_is_within_one_point_of_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r["ticket_id"]: r["speed_percentile_score"] for r in QUERIES["speed_percentile"](spark, root).collect()}
    approx = {r["ticket_id"]: (r["ttc_seconds"], r["speed_percentile_score"]) for r in QUERIES["approx_speed_percentile"](spark, root).collect()}
    assert set(exact) == set(approx)
    for tid, (secs, score) in approx.items():
        if exact[tid] is None:
            assert score is None
        else:
            assert abs(score - exact[tid]) <= 1.0 and 0.0 <= score <= 100.0
    by_secs = sorted((s, p) for s, p in approx.values() if s is not None)
    assert all(b[1] >= a[1] for a, b in zip(by_secs, by_secs[1:]))


def test_prompts_carry_whole_transcripts_and_the_speed(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scan = {r["ticket_id"]: r["transcript"] for r in QUERIES["ticket_scan"](spark, root).collect()}
    pct = {r["ticket_id"]: r["speed_percentile_score"] for r in QUERIES["speed_percentile"](spark, root).collect()}
    usable = {r["ticket_id"] for r in QUERIES["transcript_filter"](spark, root).collect()}
    pending = {r["ticket_id"] for r in QUERIES["pending_tickets"](spark, root).collect()}
    prompts = {r["ticket_id"]: r["prompt"] for r in QUERIES["ticket_prompts"](spark, root).collect()}
    assert set(prompts) == pending & usable
    for tid, prompt in prompts.items():
        assert prompt.endswith(scan[tid])
        assert ("unavailable" in prompt) if pct[tid] is None else (f"{pct[tid]:.1f}" in prompt)


def test_model_stage_stores_one_result_per_prompt(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    prompts = {r["ticket_id"] for r in QUERIES["ticket_prompts"](spark, root).collect()}
    out = QUERIES["classify_tickets"](spark, root, backoff=0.0).collect()
    assert sorted(r["ticket_id"] for r in out) == sorted(prompts)
    assert all(r["attempts"] == 1 and r["error"] is None and r["client_experience_quality_score"] in {"High", "Medium", "Low"} for r in out)
