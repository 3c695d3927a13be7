"""Estimate the probability that a job's next run fails from its run history.

Uses a beta-binomial model: each job's observed failure rate is shrunk towards the global rate, as
if it had `strength` additional runs at that rate. The prior strength is a weighted mean of
candidate values, each weighted by its leave-one-out likelihood and by a hyperprior centered on 10,
which dominates when there are few runs. The model only needs per-job counts, so training takes two
aggregations regardless of the number of jobs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.joins import lookup
from meterwell.plans.billing.attribution import FAILED, RUN_KEYS
from meterwell.plans.billing.job_definitions import JOB_KEYS
from meterwell.session import checkpoint_dataframe
from meterwell.sources.tables import read_table

PRIOR_STRENGTHS = (2, 3, 5, 7, 10, 15, 20, 30, 50, 100)
# Median and log-scale standard deviation of the log-normal hyperprior on the strength.
USUAL_STRENGTH, STRENGTH_SPREAD = 10, 0.5


@dataclass(frozen=True)
class FailurePrior:
    """Beta prior on a job's failure rate, with mean `rate` and pseudo-count `strength`."""

    rate: float
    strength: float

    def probability(self, failures: Column, runs: Column) -> Column:
        return (failures + self.strength * self.rate) / (runs + self.strength)


def get_first_run_results(timeline: DataFrame) -> DataFrame:
    """Return each run's start time, plus the time and failure flag of its first result."""
    first_result = "min(struct(period_end_time, result_state)) FILTER (WHERE result_state IS NOT NULL)"
    return (
        timeline.groupBy(*RUN_KEYS)
        .agg(
            F.min("period_start_time").alias("started_at"),
            F.expr(f"{first_result} AS first"),
        )
        .select(*RUN_KEYS, "started_at", "first.*")
        .selectExpr(
            *RUN_KEYS,
            "started_at",
            "period_end_time AS ended_at",
            f"{FAILED} AS failed",
        )
    )


def fit_prior(job_counts: DataFrame) -> FailurePrior:
    """Fit the prior to the per-job `runs` and `failures` columns."""
    runs, failures = job_counts.agg(F.sum("runs"), F.sum("failures")).first()
    rate = ((failures or 0) + 0.5) / ((runs or 0) + 1)
    log_likelihoods = job_counts.agg(
        *(_leave_one_out_log_likelihood(FailurePrior(rate, s)) for s in PRIOR_STRENGTHS)
    ).first()
    log_posteriors = [
        log_likelihood
        - (math.log(strength / USUAL_STRENGTH) / STRENGTH_SPREAD) ** 2 / 2
        for strength, log_likelihood in zip(PRIOR_STRENGTHS, log_likelihoods)
    ]
    weights = [
        math.exp(log_posterior - max(log_posteriors))
        for log_posterior in log_posteriors
    ]
    return FailurePrior(rate, fmean(PRIOR_STRENGTHS, weights))


def _leave_one_out_log_likelihood(prior: FailurePrior) -> Column:
    """Sum the log-likelihood of each run given its job's other runs, as exact decimals.

    The sum is halved because every pair of runs is counted twice, once in each direction.
    """
    runs, failures = F.col("runs"), F.col("failures")
    failure_term = failures * F.zeroifnull(
        F.log(prior.probability(failures - 1, runs - 1))
    )
    non_failure_term = (runs - failures) * F.zeroifnull(
        F.log(1 - prior.probability(failures, runs - 1))
    )
    return (
        F.zeroifnull(
            F.sum((failure_term + non_failure_term).cast("decimal(28,9)"))
        ).cast("double")
        / 2
    )


def run_failure_risk(
    spark: SparkSession, data_dir: str, trained_until: date = date(2025, 3, 17)
) -> DataFrame:
    """Return failure probability and actual outcome for runs started on or after `trained_until`.

    The model is trained only on results from before that date, so the scored runs are held out.
    """
    runs = checkpoint_dataframe(
        get_first_run_results(read_table(spark, data_dir, "job_run_timeline"))
    )
    cutoff = f"TIMESTAMP_NTZ '{trained_until.isoformat()}'"
    job_counts = (
        runs.filter(f"ended_at < {cutoff}")
        .groupBy(*JOB_KEYS)
        .agg(F.count("*").alias("runs"), F.count_if("failed").alias("failures"))
    )
    risk = fit_prior(job_counts).probability(
        F.zeroifnull("failures"), F.zeroifnull("runs")
    )
    holdout_runs = lookup(runs.filter(f"started_at >= {cutoff}"), job_counts, JOB_KEYS)
    return holdout_runs.select(*RUN_KEYS, risk.alias("failure_probability"), "failed")
