"""Group Spark jobs that share stages, since shared work cannot be attributed to a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.components import connected_components
from meterwell.operators.joins import lookup_large
from meterwell.plans.spark_apps import work
from meterwell.session import checkpoint_dataframe

_FAMILY_KEY = ["app_id", "family_id"]


def shared_stage_job_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each job to a family: a connected component of jobs linked by shared stages.

    The family id is its smallest job id. Each job gets an edge only to the first job of each of its
    stages, so the edge count is linear rather than quadratic in the jobs sharing a stage.
    """
    jobs = checkpoint_dataframe(
        work.read_jobs(spark, data_dir).select(*work.SPARK_JOB_KEY, "stage_ids")
    )
    job_stages = work.explode_job_stages(jobs)
    stages = job_stages.groupBy(*work.STAGE_KEY).agg(
        F.min("spark_job_id").alias("first_job")
    )
    edges = lookup_large(job_stages, stages, work.STAGE_KEY, "inner").selectExpr(
        "app_id AS graph", "spark_job_id AS node", "first_job AS parent"
    )
    roots = connected_components(edges)

    # Count each stage once by attributing it to its first job.
    contributions = (
        jobs.selectExpr(*work.SPARK_JOB_KEY, "spark_job_id AS family_id", "0 AS stages")
        .union(roots.selectExpr("graph", "node", "parent", "0"))
        .union(stages.selectExpr("app_id", "first_job", "first_job", "1"))
    )
    members = checkpoint_dataframe(
        contributions.groupBy(*work.SPARK_JOB_KEY).agg(
            F.min("family_id").alias("family_id"), F.sum("stages").alias("stages")
        )
    )
    families = members.groupBy(*_FAMILY_KEY).agg(
        F.count("*").alias("family_jobs"), F.sum("stages").alias("family_stages")
    )
    return lookup_large(members, families, _FAMILY_KEY).select(
        *work.SPARK_JOB_KEY, "family_id", "family_jobs", "family_stages"
    )
