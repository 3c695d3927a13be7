"""Test approximations against error bounds, and models against brute force or held-out runs."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from meterwell import expected_sql
from meterwell.plans.billing.consumption import approx_unique_counts
from meterwell.plans.billing.forecast import daily_cost_forecast
from meterwell.plans.billing.job_spend import approx_run_cost_p90
from meterwell.plans.job_runs.failure_risk import fit_prior, run_failure_risk
from meterwell.plans.logs.templates import log_message_templates
from meterwell.plans.sql_queries.reports import approx_query_latency
from tests import rows
from tests.comparing import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _run_reference_query(data_dir: str, name: str) -> list[tuple]:
    result = run_sql(data_dir, expected_sql.statement(name))
    return [tuple(row.values()) for row in result.to_pylist()]


def _assert_rank_within_error(
    value, population: list, quantile: float, error: float
) -> None:
    assert value in population
    assert (
        sum(x < value for x in population) <= (quantile + error) * len(population) + 1
    )
    assert (
        sum(x <= value for x in population) >= (quantile - error) * len(population) - 1
    )


def test_run_cost_percentiles_are_observed_costs_within_rank_error(spark, data_dir):
    costs = {
        row[:2]: row[2] for row in _run_reference_query(data_dir, "run_costs_by_job")
    }
    result = approx_run_cost_p90(spark, data_dir).collect()
    assert len(result) == len(costs)
    for workspace, job, run_count, max_cost, p90 in result:
        assert (run_count, max_cost) == (
            len(costs[workspace, job]),
            max(costs[workspace, job]),
        )
        _assert_rank_within_error(p90, costs[workspace, job], 0.9, 0.001)


def test_latency_percentiles_are_within_rank_error_on_large_input(spark, land):
    rng = random.Random(4)
    durations = {"h": [rng.randrange(10**7) for _ in range(30_000)], None: [5, 7]}
    snapshots = [
        rows.query(f"{warehouse} {n}", 0, 1, warehouse_id=warehouse, duration=duration)
        for warehouse, warehouse_durations in durations.items()
        for n, duration in enumerate([*warehouse_durations, None])
    ]
    result = approx_query_latency(spark, land(query_history=snapshots)).collect()
    assert Counter(row.scope for row in result) == {"warehouse": 2, "all": 1}
    for scope, warehouse, query_count, max_duration, *percentiles in result:
        population = (
            durations["h"] + durations[None] if scope == "all" else durations[warehouse]
        )
        assert (query_count, max_duration) == (len(population), max(population))
        for value, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            _assert_rank_within_error(value, population, quantile, 0.0005)


def test_approx_unique_counts_are_within_tolerance_and_exact_for_zero(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in _run_reference_query(data_dir, "exact_unique_counts")
    }
    result = approx_unique_counts(spark, data_dir).collect()
    assert len(result) == len(exact)
    for _, day, workspace, record_count, *estimates in result:
        assert record_count == exact[day, workspace][0]
        assert estimates == pytest.approx(exact[day, workspace][1:], rel=0.03)


def test_forecast_matches_least_squares_fit_per_workspace(spark, data_dir):
    costs = {
        row[:2]: row[2]
        for row in _run_reference_query(data_dir, "daily_workspace_cost")
    }
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(96 + 14)]
    design = np.array([[1, n, day.weekday() >= 5] for n, day in enumerate(days)], float)
    expected = {}
    for workspace in {workspace for workspace, _ in costs}:
        history = [costs.get((workspace, day), 0) for day in days[:96]]
        coef = np.linalg.lstsq(design[:96], history)[0]
        expected |= {
            (workspace, days[n]): (design[n] @ coef, coef[1])
            for n in range(96, len(days))
        }

    result = {
        row[:2]: row[2:] for row in daily_cost_forecast(spark, data_dir).collect()
    }
    assert result == {
        key: pytest.approx(expected[key], rel=1e-8, abs=1e-8) for key in expected
    }


def _generate_run_timeline(
    failure_rates: list[float], past_runs: int, seed: int
) -> list[dict]:
    rng = random.Random(seed)
    return [
        rows.run_slice(
            hour,
            hour + 1,
            "FAILED" if rng.random() < rate else "SUCCEEDED",
            str(job),
            str(hour),
        )
        for job, rate in enumerate(failure_rates)
        for hour in [*range(-1000, -1000 + past_runs), *range(10)]
    ]


@pytest.mark.parametrize(
    "rates", [[0.02, 0.05, 0.9] * 200, [0.2] * 600], ids=["unlike", "alike"]
)
def test_failure_risk_outperforms_fixed_smoothing_on_held_out_runs(spark, land, rates):
    timeline = _generate_run_timeline(rates, past_runs=10, seed=6)
    training_runs = [run for run in timeline if run["run_id"].startswith("-")]
    failures = Counter(
        run["job_id"] for run in training_runs if run["result_state"] == "FAILED"
    )
    base_rate = failures.total() / len(training_runs)

    scored = run_failure_risk(spark, land(job_run_timeline=timeline)).collect()

    assert len(scored) == 10 * len(rates)
    model_error = sum((run.failure_probability - run.failed) ** 2 for run in scored)
    baseline_error = sum(
        ((failures[run.job_id] + 10 * base_rate) / 20 - run.failed) ** 2
        for run in scored
    )
    assert model_error < baseline_error


def test_prior_strength_adapts_even_with_short_history(spark):
    def fit_strength(*failure_counts: int) -> float:
        jobs = [(20, count) for count in failure_counts * 10]
        return fit_prior(
            spark.createDataFrame(jobs, "runs long, failures long")
        ).strength

    assert fit_strength(0, 20) < 3 and fit_strength(10, 10) > 15


def test_failure_risk_has_no_leakage_from_scored_runs(spark, land):
    slices = [
        rows.run_slice(0, 1, "FAILED", job="a"),
        rows.run_slice(0, 1, None, job="b"),
    ]
    scored_df = run_failure_risk(spark, land(job_run_timeline=slices))
    assert rows.values(scored_df, "failed", "failure_probability") == [
        (None, 0.5),
        (True, 0.5),
    ]


def test_log_templates_recover_original_message_patterns(spark, land):
    rng = random.Random(8)
    users = ["".join(rng.choices("ghijklmnop", k=6)) for _ in range(40)]
    patterns = {
        "Auth: user {user} logged in from 10.0.0.{n}": "Auth: user <*> logged in from <*>",
        "Task {n} finished in {n}.5 s": "Task <*> finished in <*> s",
        "Task {n} vanished in {n} s": "Task <*> vanished in <*> s",
        "Lease 0x{n}f held by {user}": "Lease <*> held by <*>",
    }
    formats = rng.choices(list(patterns), k=600)
    messages = [
        fmt.format(user=rng.choice(users), n=rng.randrange(999)) for fmt in formats
    ]
    lines = [
        rows.log_line(n, rows.log4j(n, message)) for n, message in enumerate(messages)
    ]
    rare_line = rows.log4j(12.5 * 86_400, "Auth: the disk is on fire")
    other_lines = [
        rows.log_line(n, line, cluster_id="other")
        for n, line in enumerate([rare_line, None])
    ]

    result_df = log_message_templates(
        spark, land(log_lines=lines + lines[:50] + other_lines)
    )

    expected = [
        ("c", patterns[fmt], count, False) for fmt, count in Counter(formats).items()
    ]
    expected.append(("other", "Auth: the disk is on fire", 1, True))
    actual = rows.values(result_df, "cluster_id", "template", "occurrences", "is_new")
    assert actual == sorted(expected)


def test_log_templates_count_every_console_line_once(spark, data_dir):
    counts_df = (
        log_message_templates(spark, data_dir).groupBy("cluster_id").sum("occurrences")
    )
    assert rows.values(counts_df) == sorted(
        _run_reference_query(data_dir, "console_lines_by_cluster")
    )
