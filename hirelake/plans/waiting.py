"""How long people wait: for a decision, before they apply again, and for an opening to be filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hirelake.functions import days_between
from hirelake.operators import running_total
from hirelake.plans.interviewers import stage_order
from hirelake.plans.metrics import as_of_date, hires
from hirelake.plans.model import dim_roles, fact_applications, mart_from_folder
from hirelake.plans.staging import stage_applications, stage_interviews
from hirelake.schemas import (
    APPLICATION_OPENINGS,
    INTERVIEW_PANELS,
    RAW_APPLICATIONS,
    RAW_INTERVIEWS,
    RAW_OPENINGS,
    STAGES,
    VALID_ROLES,
)
from hirelake.sources.raw import read_raw


def by_day() -> WindowSpec:
    return Window.partitionBy("role_level").orderBy("day")


def waits_by_day(applications: DataFrame, as_of=None) -> DataFrame:
    """Per role level and days waited: applications, those decided then, and hires among these.

    ``at_risk`` are those that waited at least as long.  Applications made after ``as_of`` or
    decided before they were made are left out.
    """
    today = as_of_date(as_of)
    decided = F.coalesce(F.col("decision_date") <= today, F.lit(False))
    waited = F.when(decided, F.col("days_to_decision")).otherwise(days_between(today, "applied_date"))
    return (applications.where((F.col("applied_date") <= today) & (F.coalesce("days_to_decision", F.lit(0)) >= 0))
            .groupBy("role_level", waited.alias("day"))
            .agg(F.count("*").alias("waited"), F.count_if(decided).alias("decisions"),
                 F.count_if(decided & F.col("hired")).alias("hires"))
            .withColumn("at_risk", F.sum("waited").over(by_day().rowsBetween(Window.currentRow, Window.unboundedFollowing))))


def undecided_share_by_day(facts: DataFrame, as_of=None) -> DataFrame:
    """Share of applications still undecided after each number of days, per role level.

    A Kaplan-Meier estimate: open applications count as long as they have waited, so recent
    ones do not make the wait look shorter than it is.  ``as_of`` is today if not given.  Rows
    are counted by role and day before anything is ordered, so a window never holds more rows
    than there are days.
    """
    upto = by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (waits_by_day(facts.withColumn("hired", F.lit(False)), as_of).where("decisions > 0")
            .withColumn("undecided_share", F.product(1 - F.col("decisions") / F.col("at_risk")).over(upto))
            .join(F.broadcast(dim_roles(facts.sparkSession)), "role_level")
            .select("role_level", "level_order", "day", "at_risk", "decisions", "undecided_share")
            .orderBy("level_order", "day"))


def expected_hires_by_role(mart: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """How many open applications will likely become hires within the next ``days`` days.

    Each open application shares the fate of those that had waited as long as it has: the
    chance of a hire on a later day is the share still undecided before that day, among those
    undecided now, times the rate of hires on it.  Everything is worked out on counts by day.
    """
    before = by_day().rowsBetween(Window.unboundedPreceding, -1)
    still = 1 - F.col("decisions") / F.col("at_risk")
    waits = (waits_by_day(mart.withColumn("hired", F.col("passed_interview_count") > 0), as_of)
             .withColumn("share_before", F.coalesce(F.product(still).over(before), F.lit(1.0)))
             .withColumn("hired_share", F.col("share_before") * F.col("hires") / F.col("at_risk"))
             .withColumn("hired_soon", F.coalesce(F.sum("hired_share").over(by_day().rangeBetween(1, days)), F.lit(0.0)))
             .withColumn("open", F.col("waited") - F.col("decisions")).where("open > 0"))
    return (waits.groupBy("role_level")
            .agg(F.sum("open").alias("open_applications"),
                 F.sum(F.col("open") * F.col("hired_soon") / (F.col("share_before") * still)).alias("expected_hires"))
            .join(F.broadcast(dim_roles(mart.sparkSession)), "role_level")
            .select("role_level", "level_order", "open_applications", "expected_hires").orderBy("level_order"))


def waiting_time_between_steps(stg_applications: DataFrame, stg_interviews: DataFrame, panels: DataFrame) -> DataFrame:
    """Per role level and move from one step to the next: applications, mean and median days.

    Steps are the application, the first interview of each stage and the decision, in order of
    their dates.  Interviews shrink to one row per application and stage before they meet the
    applications, so a placeholder application with very many interviews is no hot spot.
    """
    stages = panels.select("interview_id", stage_order("stage").alias("place")).where("place IS NOT NULL").distinct()
    held = (stg_interviews.where("interview_date IS NOT NULL").join(stages, "interview_id")
            .groupBy("app_id", "place").agg(F.min("interview_date").alias("day"))
            .groupBy("app_id").agg(F.collect_list(F.struct("day", F.col("place").cast("int").alias("place"))).alias("held")))

    def step(day: str, place: int):
        return F.array(F.struct(F.col(day).alias("day"), F.lit(place).alias("place")))

    names = F.array(*map(F.lit, ["Applied", *STAGES, "Decided"]))
    steps = F.array_sort(F.filter(
        F.concat(step("applied_date", 0), F.coalesce("held", F.array().cast("array<struct<day:date,place:int>>")),
                 step("decision_date", len(STAGES) + 1)),
        lambda each: each["day"].isNotNull()))
    moves = F.transform(F.slice("steps", 2, len(STAGES) + 2), lambda to, number: F.struct(
        F.get(names, F.get("steps", number)["place"]).alias("from_step"), F.get(names, to["place"]).alias("to_step"),
        days_between(to["day"], F.get("steps", number)["day"]).alias("days")))
    return (stg_applications.select("app_id", "role_level", "applied_date", "decision_date").distinct()
            .join(held, "app_id", "left").select("role_level", steps.alias("steps"))
            .select("role_level", F.inline(moves)).groupBy("role_level", "from_step", "to_step")
            .agg(F.count("*").alias("applications"), F.avg("days").alias("avg_days"), F.median("days").alias("median_days")))


def candidate_reapplications(raw_applications: DataFrame) -> DataFrame:
    """Applications of people who applied before, at another role level or after a decision.

    What lies before a day is carried from day to day of a candidate, and only applications of
    the same candidate and day are put in order, so one that stands for very many people is
    spread over the cluster.
    """
    rank = F.struct("loaded_at", "applied_date", "decision_date", "role_level")
    rows = (raw_applications
            .where(F.col("app_id").isNotNull() & F.col("candidate_id").isNotNull()
                   & F.col("role_level").isin(VALID_ROLES) & F.col("applied_date").isNotNull())
            .groupBy("candidate_id", "app_id").agg(F.max(rank).alias("latest"))
            .select("candidate_id", "app_id", "latest.applied_date", "latest.decision_date", "latest.role_level"))
    application = F.struct("applied_date", "app_id", "role_level")
    applied = rows.groupBy("candidate_id", F.col("applied_date").alias("day")).agg(F.max(application).alias("last"))
    decided = rows.where("decision_date >= applied_date").select(
        "candidate_id", F.col("decision_date").alias("day"), F.col("decision_date").alias("decided"))
    days = applied.unionByName(decided, allowMissingColumns=True).groupBy("candidate_id", "day").agg(
        F.max("last").alias("last"), F.max("decided").alias("decided"))
    earlier = Window.partitionBy("candidate_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("candidate_id", F.col("day").alias("applied_date"), F.max("last").over(earlier).alias("carried"),
                         F.max("decided").over(earlier).alias("last_decision_date")).where("carried IS NOT NULL OR last_decision_date IS NOT NULL")
    same_day = Window.partitionBy("candidate_id", "applied_date").orderBy("app_id")
    return (rows.withColumn("same_day", F.lag(application).over(same_day))
            .join(before, ["candidate_id", "applied_date"], "left")
            .withColumn("previous", F.coalesce("same_day", "carried"))
            .where("previous IS NOT NULL AND (role_level <> previous.role_level OR last_decision_date IS NOT NULL)")
            .select("candidate_id", "app_id", "role_level", "applied_date",
                    F.col("previous.app_id").alias("previous_app_id"), F.col("previous.role_level").alias("previous_role_level"),
                    days_between("applied_date", "previous.applied_date").alias("days_since_previous"), "last_decision_date",
                    days_between("applied_date", "last_decision_date").alias("days_since_decision")))


def opening_time_to_fill(raw_openings: DataFrame, application_openings: DataFrame, mart: DataFrame) -> DataFrame:
    """Per job opening: its hires, when its last position was filled, and the days that took.

    Hires are counted per opening and day first; the date of the n-th hire is the first day on
    which their running total reaches the number of positions.
    """
    rank = F.struct("loaded_at", "opened_date", "positions", "role_level")
    openings = (raw_openings.where("opening_id IS NOT NULL").groupBy("opening_id").agg(F.max(rank).alias("latest"))
                .select("opening_id", "latest.role_level", "latest.opened_date", "latest.positions"))
    hired = hires(mart).groupBy("app_id").agg(F.min("decision_date").alias("day"))
    days = (application_openings.where("opening_id IS NOT NULL").distinct().join(hired, "app_id")
            .groupBy("opening_id", "day").agg(F.count("*").alias("hires")))
    filled = (running_total(days, ["opening_id"], ["day"], "hires", "total")
              .join(openings.select("opening_id", "positions"), "opening_id").groupBy("opening_id")
              .agg(F.sum("hires").alias("hires"),
                   F.min(F.when((F.col("total") >= F.col("positions")) & (F.col("positions") >= 1), F.col("day"))).alias("filled_date")))
    return openings.join(filled, "opening_id", "left").select(
        "opening_id", "role_level", "opened_date", "positions", F.coalesce("hires", F.lit(0)).cast("long").alias("hires"),
        "filled_date", days_between("filled_date", "opened_date").alias("days_to_fill"))


def undecided_share_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return undecided_share_by_day(fact_applications(stage_applications(read_raw(spark, folder, RAW_APPLICATIONS))))


def candidate_reapplications_job(spark: SparkSession, folder: str) -> DataFrame:
    return candidate_reapplications(read_raw(spark, folder, RAW_APPLICATIONS))


def opening_time_to_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    return opening_time_to_fill(read_raw(spark, folder, RAW_OPENINGS), read_raw(spark, folder, APPLICATION_OPENINGS),
                                mart_from_folder(spark, folder))


def expected_hires_by_role_job(spark: SparkSession, folder: str) -> DataFrame:
    return expected_hires_by_role(mart_from_folder(spark, folder))


def waiting_time_between_steps_job(spark: SparkSession, folder: str) -> DataFrame:
    return waiting_time_between_steps(
        stage_applications(read_raw(spark, folder, RAW_APPLICATIONS)),
        stage_interviews(read_raw(spark, folder, RAW_INTERVIEWS)), read_raw(spark, folder, INTERVIEW_PANELS))
