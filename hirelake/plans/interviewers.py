"""Interviews by stage and by the people who hold them.

Panels name the interviewers and the stage of each interview, at times twice or in odd
spellings.  An interview's rows are counted per interviewer, stage or day before they are
put together, so a placeholder interviewer with a large share of all interviews is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import trim_whitespace
from hirelake.plans.model import dim_roles
from hirelake.plans.staging import stage_applications, stage_interviews
from hirelake.schemas import INTERVIEW_PANELS, NO_SHOW, PASSED, RAW_APPLICATIONS, RAW_INTERVIEWS, STAGES
from hirelake.sources.raw import read_raw


def stage_order(stage: Column | str) -> Column:
    """The place of a stage, whatever its case and outer white space; NULL for other texts."""
    place = F.array_position(F.array(*[F.lit(name.lower()) for name in STAGES]), F.lower(trim_whitespace(stage)))
    return F.when(place > 0, place)


def interview_stage_funnel(stg_applications: DataFrame, stg_interviews: DataFrame, panels: DataFrame) -> DataFrame:
    """Per role level and stage: applications that reached it, passed it and went further."""
    stages = panels.select("interview_id", stage_order("stage").alias("stage_order")).where("stage_order IS NOT NULL").distinct()
    held = (stg_interviews.select("interview_id", "app_id", (F.col("outcome") == PASSED).alias("passed"))
            .join(stages, "interview_id").groupBy("app_id", "stage_order").agg(F.bool_or("passed").alias("passed"))
            .groupBy("app_id").agg(F.max("stage_order").alias("furthest"),
                                   F.collect_list(F.struct("stage_order", "passed")).alias("stages")))
    reached = (stg_applications.select("app_id", "role_level").distinct().join(held, "app_id")
               .select("role_level", "furthest", F.inline("stages")))
    return (reached.groupBy("role_level", "stage_order")
            .agg(F.count("*").alias("applications"), F.count_if("passed").alias("passed"),
                 F.count_if(F.col("furthest") > F.col("stage_order")).alias("advanced"))
            .join(F.broadcast(dim_roles(panels.sparkSession)), "role_level")
            .select("role_level", "level_order", F.element_at(F.array(*map(F.lit, STAGES)), F.col("stage_order").cast("int")).alias("stage"),
                    "stage_order", "applications", "passed", "advanced")
            .orderBy("level_order", "stage_order"))


def interviewer_calibration(stg_interviews: DataFrame, panels: DataFrame) -> DataFrame:
    """Per interviewer: passes next to what colleagues' pass rates at the same stages let expect."""
    judges = panels.where("interviewer_id IS NOT NULL").select(
        "interview_id", "interviewer_id", F.coalesce(stage_order("stage"), F.lit(0)).alias("stage")).distinct()
    verdicts = (stg_interviews.where(F.col("outcome") != NO_SHOW).join(judges, "interview_id")
                .groupBy("interviewer_id", "stage")
                .agg(F.count("*").alias("verdicts"), F.count_if(F.col("outcome") == PASSED).alias("passes")))
    rates = verdicts.groupBy("stage").agg((F.sum("passes") / F.sum("verdicts")).alias("rate"))
    # One row for each of the stages.
    return (verdicts.join(F.broadcast(rates), "stage").groupBy("interviewer_id")
            .agg(F.sum("verdicts").alias("verdicts"), F.sum("passes").alias("passes"),
                 F.sum(F.col("verdicts") * F.col("rate")).alias("expected_passes"))
            .withColumn("pass_ratio", F.try_divide("passes", "expected_passes")))


def interviewer_load_by_week(stg_interviews: DataFrame, panels: DataFrame) -> DataFrame:
    """Per interviewer and week from Monday: interviews, applications, no-shows and the busiest day."""
    judges = panels.where("interviewer_id IS NOT NULL").select("interview_id", "interviewer_id").distinct()
    held = (stg_interviews.where("interview_date IS NOT NULL").join(judges, "interview_id")
            .groupBy("interviewer_id", "interview_date", "app_id")
            .agg(F.count("*").alias("interviews"), F.count_if(F.col("outcome") == NO_SHOW).alias("no_shows")))
    week = F.trunc("interview_date", "week").alias("week_start")
    days = (held.groupBy("interviewer_id", "interview_date")
            .agg(F.sum("interviews").alias("interviews"), F.sum("no_shows").alias("no_shows"))
            .groupBy("interviewer_id", week).agg(F.sum("interviews").alias("interviews"), F.sum("no_shows").alias("no_shows"),
                                                 F.max("interviews").alias("busiest_day_interviews")))
    applications = held.groupBy("interviewer_id", week).agg(F.count_distinct("app_id").alias("applications"))
    return days.join(applications, ["interviewer_id", "week_start"]).select(
        "interviewer_id", "week_start", "interviews", "applications", "no_shows", "busiest_day_interviews")


def _interviews_and_panels(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return stage_interviews(read_raw(spark, folder, RAW_INTERVIEWS)), read_raw(spark, folder, INTERVIEW_PANELS)


def interview_stage_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return interview_stage_funnel(stage_applications(read_raw(spark, folder, RAW_APPLICATIONS)),
                                  *_interviews_and_panels(spark, folder))


def interviewer_calibration_job(spark: SparkSession, folder: str) -> DataFrame:
    return interviewer_calibration(*_interviews_and_panels(spark, folder))


def interviewer_load_by_week_job(spark: SparkSession, folder: str) -> DataFrame:
    return interviewer_load_by_week(*_interviews_and_panels(spark, folder))
