"""Incremental warehouse refresh: process only raw rows loaded since the last run.

Each raw table has a mark: the greatest ``loaded_at`` that the last run processed.  A run
takes the rows loaded since, and those loaded exactly at the mark that landed later, and
updates the nine derived tables so that they equal a full rebuild over all rows loaded so
far.  The tables are partitioned so that a run rewrites only what its rows can change:

* staged candidates and applications, the candidate dimension, the application fact and
  the alerts of the first two checks only grow: a run writes its rows as a partition of
  their own;
* staged interviews, the interview fact and the repeats of interview slots are
  partitioned by the period (a month, if not chosen otherwise) of the interview, the hiring
  mart by that of the application: a run makes the periods anew that its rows reach,
  directly or through their application or candidate;
* the alert log is numbered anew, as its ids run from 1 to N in check order.

A run is recorded once all its tables are written.  One that is stopped part-way is done
again by the next, which replaces the same partitions.  Raw tables are only read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, MapType, StringType, StructField, StructType

from hirelake.operators import lowest_per_key, surplus_per_key
from hirelake.plans.metrics import cumulative_hires_by_source, monthly_active_applications
from hirelake.plans.model import (
    dim_candidates,
    dim_roles,
    dm_hiring_process_from_staged,
    fact_applications,
    fact_interviews,
)
from hirelake.plans.quality import (
    dq_decision_before_application,
    dq_interview_before_application,
    duplicate_slot_alerts,
    number_alerts,
)
from hirelake.plans.staging import SLOT, stage_applications, stage_candidates, stage_interviews, valid_interviews
from hirelake.plans.warehouse import publish_metric_views
from hirelake.schemas import (
    ALERT_SCHEMA,
    DECLARED_COLUMNS,
    RAW_APPLICATIONS,
    RAW_CANDIDATES,
    RAW_INTERVIEWS,
    RAW_SCHEMAS,
    RAW_TABLES,
)
from hirelake.sources.partitions import (
    in_partitions,
    overwrite_partition,
    overwrite_partitions,
    overwrite_partitions_in_place,
    read_partitions,
    touched,
)

# A completed run: its number and, for each raw table, the greatest loaded_at that it
# processed, in microseconds since the epoch.
RUN_SCHEMA = StructType([StructField("marks", MapType(StringType(), LongType())), StructField("run", LongType())])
RUN, PERIOD = StructField("run", LongType()), StructField("period", DateType())

# The layers a run can keep current; each needs staging, and their tables in build order.
PARTS = ("staging", "alerts", "star", "mart")
PART_TABLES = {
    "staging": ["stg_candidates", "stg_applications", "stg_interviews"],
    "alerts": ["dq_alerts"],
    "star": ["dim_candidates", "dim_roles", "fact_applications", "fact_interviews"],
    "mart": ["dm_hiring_process"],
}


def derived_tables(spark: SparkSession) -> dict[str, tuple[StructType, StructField]]:
    """The columns of every kept table, and the column that partitions it."""
    raw = [spark.createDataFrame([], RAW_SCHEMAS[table]) for table in RAW_TABLES]
    candidates, applications, interviews = stage_candidates(raw[0]), stage_applications(raw[1]), stage_interviews(raw[2])
    check = dq_decision_before_application(raw[1])
    return {name: (rows.schema, by) for name, rows, by in (
        ("stg_candidates", candidates, RUN), ("stg_applications", applications, RUN), ("stg_interviews", interviews, PERIOD),
        ("early_interviews", check, RUN), ("early_decisions", check, RUN),
        ("repeated_slots", interviews.select(*SLOT, "interview_id"), PERIOD),
        ("dim_candidates", dim_candidates(candidates), RUN), ("dim_roles", dim_roles(spark), RUN),
        ("fact_applications", fact_applications(applications), RUN),
        ("fact_interviews", fact_interviews(interviews, applications), PERIOD),
        ("dm_hiring_process", dm_hiring_process_from_staged(candidates, applications, interviews), PERIOD),
    )} | {"dq_alerts": (ALERT_SCHEMA, ALERT_SCHEMA["check_name"])}


class IncrementalWarehouse:
    """Derived tables under ``root``, kept current one run at a time.

    ``parts`` chooses the layers kept (all by default); staging is always kept
    since every other layer reads it.  ``database``, when given, names a catalog
    database whose views show the tables as of the last complete run.  ``period`` is what
    dated tables are partitioned by: "month", or "quarter" or "year" for small ones.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 parts: Sequence[str] = PARTS, period: str = "period"):
        self.spark = spark
        self.period = period
        self.root = root.rstrip("/")
        self.database = database
        self.parts = set(parts) | {"staging"}
        self.kept = derived_tables(spark)

    # -- reading -----------------------------------------------------------
    def last_run(self) -> tuple[int, dict[str, int]] | None:
        """(run, marks) of the last completed run, or None."""
        row = read_partitions(self.spark, f"{self.root}/runs", RUN_SCHEMA, "run").orderBy(F.desc("run")).first()
        return None if row is None else (row["run"], row["marks"])

    def tables(self) -> list[str]:
        """The derived tables this warehouse keeps, in build order."""
        return [name for part in PARTS if part in self.parts for name in PART_TABLES[part]]

    def table(self, name: str) -> DataFrame:
        """A derived table as of the last completed run."""
        last = self.last_run()
        if last is None:
            raise LookupError("no run has completed yet")
        return self._as_of(name, last[0])

    def _as_of(self, name: str, run: int) -> DataFrame:
        schema, by = self.kept[name]
        rows = self._stored(name)
        return (rows.where(F.col("run") <= run) if by == RUN else rows).select(*schema.names)

    def _stored(self, name: str) -> DataFrame:
        """A kept table as it is now, with the column that partitions it."""
        schema, by = self.kept[name]
        fields = [field for field in schema if field.name != by.name]
        return read_partitions(self.spark, f"{self.root}/{name}", StructType([*fields, by]), by.name)

    # -- writing -----------------------------------------------------------
    def _add(self, run: int, name: str, rows: DataFrame) -> None:
        """Add the rows of one run to a table that only grows."""
        overwrite_partition(rows, f"{self.root}/{name}", "run", run)

    def _replace(self, name: str, rows: DataFrame, date: str) -> None:
        """Replace the periods that ``rows`` have by their ``date``."""
        overwrite_partitions_in_place(
            rows.withColumn("period", F.trunc(date, self.period)), f"{self.root}/{name}", "period")

    # -- one run -----------------------------------------------------------
    def refresh(self, raw: dict[str, DataFrame]) -> DataFrame:
        """Process the raw rows loaded since the last run; row counts as refresh_warehouse."""
        last = self.last_run()
        run, marks = (1, {}) if last is None else (last[0] + 1, dict(last[1]))
        new, old, at_mark, found = {}, {}, {}, last is None
        for name in RAW_TABLES:
            rows, mark = raw[name], marks.get(name)
            if mark is None:
                new[name], old[name] = rows, rows.limit(0)
            else:
                # Folded to a timestamp literal, so the filter reaches the Parquet scan.
                at = F.timestamp_micros(F.lit(mark))
                taken = self._taken(name).where(F.col("run") == last[0]).drop("run")
                new[name] = rows.where(F.col("loaded_at") > at).unionByName(
                    rows.where(F.col("loaded_at") == at).exceptAll(taken))
                old[name] = rows.where(F.col("loaded_at") < at).unionByName(taken)
            latest = new[name].agg(F.max(F.unix_micros("loaded_at"))).first()[0]
            if latest is not None:
                marks[name], found = latest, True
            if name in marks:
                at_mark[name] = rows.where(F.col("loaded_at") == F.timestamp_micros(F.lit(marks[name])))
        if found:
            for name, rows in at_mark.items():
                self._add(run, f"at_mark/{name}", rows)
            self.apply(run, new, old)
            self.commit(run, marks)
        completed = run if found else last[0]
        self._publish(completed)
        return self._row_counts(completed)

    def _taken(self, name: str) -> DataFrame:
        """Raw rows loaded exactly at the mark that earlier runs have processed."""
        return read_partitions(self.spark, f"{self.root}/at_mark/{name}", StructType([*RAW_SCHEMAS[name], RUN]), "run")

    def apply(self, run: int, new: dict[str, DataFrame], old: dict[str, DataFrame]) -> None:
        """Bring every kept table up to date with the raw rows in ``new``.

        ``old`` holds all raw rows of earlier runs; only the alerts read them.
        """
        candidates, applications = stage_candidates(new[RAW_CANDIDATES]), stage_applications(new[RAW_APPLICATIONS])
        interviews = valid_interviews(new[RAW_INTERVIEWS]).select(*DECLARED_COLUMNS[RAW_INTERVIEWS])
        periods = touched(interviews.select(F.trunc("interview_date", self.period).alias("period")), "period")
        self._add(run, "stg_candidates", candidates)
        self._add(run, "stg_applications", applications)
        before = self._stored("stg_interviews").where(in_partitions(F.col("period"), periods))
        slots = before.unionByName(interviews.withColumn("period", F.trunc("interview_date", self.period)))
        # Grouped by period first, slots come out in the order in which partitions are written.
        overwrite_partitions_in_place(
            lowest_per_key(slots, ["period", *SLOT], "interview_id"), f"{self.root}/stg_interviews", "period")
        if "alerts" in self.parts:
            self._apply_alerts(run, new, old, periods)
        if "star" in self.parts:
            self._add(run, "dim_candidates", dim_candidates(candidates))
            self._add(0, "dim_roles", dim_roles(self.spark))
            self._add(run, "fact_applications", fact_applications(applications))
            self._apply_interview_fact(applications, periods)
        if "mart" in self.parts:
            self._apply_mart(candidates, applications, interviews)

    def _apply_alerts(self, run: int, new: dict[str, DataFrame], old: dict[str, DataFrame], periods: list) -> None:
        seen = {name: old[name].unionByName(new[name]) for name in (RAW_APPLICATIONS, RAW_INTERVIEWS)}
        self._add(run, "early_interviews", dq_interview_before_application(
            new[RAW_INTERVIEWS], seen[RAW_APPLICATIONS]).unionByName(
            dq_interview_before_application(old[RAW_INTERVIEWS], new[RAW_APPLICATIONS])))
        self._add(run, "early_decisions", dq_decision_before_application(new[RAW_APPLICATIONS]))
        slots = valid_interviews(seen[RAW_INTERVIEWS]).where(in_partitions(F.trunc("interview_date", self.period), periods))
        self._replace("repeated_slots", surplus_per_key(
            slots.select(*SLOT, "interview_id"), SLOT, "interview_id"), "interview_date")
        alerts = [self._stored("early_interviews").drop("run"), self._stored("early_decisions").drop("run"),
                  duplicate_slot_alerts(self._stored("repeated_slots"))]
        overwrite_partitions(number_alerts(reduce(DataFrame.unionByName, [
            rows.withColumn("_check", F.lit(place)) for place, rows in enumerate(alerts)])),
            f"{self.root}/dq_alerts", "check_name")

    def _apply_interview_fact(self, applications: DataFrame, periods: list) -> None:
        """Make the periods anew that have new interviews, or interviews of new applications."""
        interviews = self._stored("stg_interviews")
        # Only interviews of other periods need to be looked up among the new applications.
        others = interviews.where(~in_partitions(F.col("period"), periods))
        reached = {*periods, *touched(others.join(applications, "app_id", "left_semi"), "period")}
        self._replace("fact_interviews", fact_interviews(
            interviews.where(in_partitions(F.col("period"), reached)), self._stored("stg_applications")), "interview_date")

    def _apply_mart(self, candidates: DataFrame, applications: DataFrame, interviews: DataFrame) -> None:
        """Make the periods anew of all applications that new rows reach, also through their candidate."""
        staged = [self._stored(f"stg_{name}") for name in ("candidates", "applications", "interviews")]
        period = F.trunc("applied_date", self.period)
        periods = {*touched(applications.select(period.alias("period")), "period")}
        # Only applications of other periods need to be looked up among the new rows.
        others = staged[1].where(~in_partitions(period, periods)).select("app_id", "candidate_id", period.alias("period"))
        if touched(others, "period"):
            same_app = applications.select("app_id").unionByName(interviews.select("app_id"))
            periods |= {*touched(others.join(same_app, "app_id", "left_semi").unionByName(
                others.join(candidates, "candidate_id", "left_semi")), "period")}
        # An application may have rows in several periods, and all of them count towards its passes:
        # only the rows of the mart are limited to the periods.
        self._replace("dm_hiring_process", dm_hiring_process_from_staged(*staged).where(
            in_partitions(period, periods)), "applied_date")

    def commit(self, run: int, marks: dict[str, int]) -> None:
        """Record ``run`` as complete."""
        overwrite_partitions(self.spark.createDataFrame([(marks, run)], RUN_SCHEMA), f"{self.root}/runs", "run")

    def _publish(self, run: int) -> None:
        """Show the tables as of the last completed run, and the metrics, as views of the database."""
        if not self.database:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name in self.tables():
            schema, by = self.kept[name]
            columns, source = ", ".join(schema.names), f"parquet.`{self.root}/{name}`"
            if self._as_of(name, run).isEmpty():
                # Without any file Spark cannot tell the columns.
                columns = ", ".join(f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}" for field in schema)
                source = "(SELECT 1) WHERE false"
            elif by == RUN:
                source += f" WHERE run <= {run}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT {columns} FROM {source}")
        if "mart" in self.parts:
            publish_metric_views(self.spark, self.database)

    def _row_counts(self, run: int) -> DataFrame:
        """One row per kept table and metric view: relation, kind and rows."""
        rows = [(name, "table", self._as_of(name, run).count()) for name in self.tables()]
        if "mart" in self.parts:
            mart = self._as_of("dm_hiring_process", run)
            rows += [("monthly_active_applications", "view", monthly_active_applications(mart).count()),
                     ("cumulative_hires_by_source", "view", cumulative_hires_by_source(mart).count())]
        return self.spark.createDataFrame(rows, "relation string, kind string, rows bigint")


def incremental_refresh(raw: dict[str, DataFrame], root: str,
                        database: str | None = None) -> DataFrame:
    """Run one incremental refresh of the warehouse kept under ``root``."""
    spark = raw[RAW_CANDIDATES].sparkSession
    return IncrementalWarehouse(spark, root, database).refresh(raw)
