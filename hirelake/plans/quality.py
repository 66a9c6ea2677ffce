"""Data-quality checks, the alert log and profiles of the raw tables.

Checks read raw data, log what they find and never block or change staging.
The alert log numbers all alerts 1..N in check order; checks are kept in an
ordered list (``CHECKS``) that users can extend.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import is_blank, iso_date, utc_date
from hirelake.operators import number_rows, repeat_rows, surplus_per_key
from hirelake.plans.model import dm_hiring_process
from hirelake.plans.staging import (
    SLOT,
    stage_applications,
    stage_candidates,
    stage_interviews,
    valid_interviews,
)
from hirelake.schemas import (
    DECLARED_COLUMNS,
    RAW_APPLICATIONS,
    RAW_CANDIDATES,
    RAW_INTERVIEWS,
    RAW_KEYS,
    RAW_SCHEMAS,
    RAW_TABLES,
    VALID_OUTCOMES,
    VALID_ROLES,
)
from hirelake.sources.raw import read_raw, read_raw_tables


def _alert(check: str, table: str, record_id, description) -> list:
    return [F.lit(check).alias("check_name"), F.lit(table).alias("source_table"),
            record_id.cast("long").alias("record_id"), description.alias("description")]


def dq_interview_before_application(raw_interviews: DataFrame,
                                    raw_applications: DataFrame) -> DataFrame:
    """Check 1: one alert per (interview, application) pair on app_id dated too early.

    Application rows are first collapsed to (app_id, applied_date, copies), so
    repeated application rows do not multiply the join; each surviving pair is
    then repeated once per copy, which keeps one alert per raw pair.
    """
    i = raw_interviews.select("interview_id", "app_id", "interview_date") \
        .where(F.col("app_id").isNotNull() & F.col("interview_date").isNotNull())
    a = (raw_applications.select("app_id", "applied_date")
         .where(F.col("app_id").isNotNull() & F.col("applied_date").isNotNull())
         .groupBy("app_id", "applied_date").agg(F.count(F.lit(1)).alias("_copies")))
    pairs = repeat_rows(
        i.join(a, "app_id", "inner").where(F.col("interview_date") < F.col("applied_date")), "_copies")
    text = F.concat(F.lit("interview_date ("), iso_date("interview_date"),
                    F.lit(") is before applied_date ("), iso_date("applied_date"), F.lit(")"))
    return pairs.select(*_alert("interview_before_application", RAW_INTERVIEWS,
                                F.col("interview_id"), text))


def dq_decision_before_application(raw_applications: DataFrame) -> DataFrame:
    """Check 2: one alert per application row decided before it was applied for."""
    rows = raw_applications.where(F.col("decision_date") < F.col("applied_date"))
    text = F.concat(F.lit("decision_date ("), iso_date("decision_date"),
                    F.lit(") is before applied_date ("), iso_date("applied_date"), F.lit(")"))
    return rows.select(*_alert("decision_before_application", RAW_APPLICATIONS,
                               F.col("app_id"), text))


def dq_duplicate_interview(raw_interviews: DataFrame) -> DataFrame:
    """Check 3: one alert per valid interview row that staging drops from its slot."""
    slots = valid_interviews(raw_interviews).select(*SLOT, "interview_id")
    return duplicate_slot_alerts(surplus_per_key(slots, SLOT, "interview_id"))


def duplicate_slot_alerts(dropped: DataFrame) -> DataFrame:
    """Check-3 alerts from (slot, interview_id) rows of dropped repeats."""
    # concat gives NULL when app_id or the date is NULL, as the log expects.
    text = F.concat(F.lit("Duplicate slot (app_id="), F.col("app_id").cast("string"),
                    F.lit(", date="), iso_date("interview_date"),
                    F.lit(", outcome="), F.col("outcome"), F.lit(")"))
    return dropped.select(*_alert("duplicate_interview", RAW_INTERVIEWS,
                                  F.col("interview_id"), text))


# The checks in log order: (name, table flagged, function of the raw tables).
CHECKS: list[tuple[str, str, Callable[[dict[str, DataFrame]], DataFrame]]] = [
    ("interview_before_application", RAW_INTERVIEWS,
     lambda raw: dq_interview_before_application(raw[RAW_INTERVIEWS], raw[RAW_APPLICATIONS])),
    ("decision_before_application", RAW_APPLICATIONS,
     lambda raw: dq_decision_before_application(raw[RAW_APPLICATIONS])),
    ("duplicate_interview", RAW_INTERVIEWS,
     lambda raw: dq_duplicate_interview(raw[RAW_INTERVIEWS])),
]


def unnumbered_alerts(raw: dict[str, DataFrame]) -> DataFrame:
    """All checks' alerts as one bag, tagged with the check's position."""
    frames = [check(raw).withColumn("_check", F.lit(i))
              for i, (_, _, check) in enumerate(CHECKS)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def number_alerts(alerts: DataFrame) -> DataFrame:
    """Give alerts ids 1..N, lower checks first (``alerts`` carries ``_check``)."""
    return number_rows(alerts, "alert_id", group_col="_check")


def dq_alerts(raw_interviews: DataFrame, raw_applications: DataFrame) -> DataFrame:
    """The alert log: every check's alerts, numbered 1..N in check order.

    Numbering checkpoints the alerts once (an eager pass) so that ids are
    assigned without moving every alert through one task.
    """
    raw = {RAW_INTERVIEWS: raw_interviews, RAW_APPLICATIONS: raw_applications}
    return number_alerts(unnumbered_alerts(raw))


def dq_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per check, even silent ones: alerts, distinct records and NULL descriptions."""
    spark = alerts.sparkSession
    checks = spark.createDataFrame(
        [(name, table, i) for i, (name, table, _) in enumerate(CHECKS)],
        "check_name string, source_table string, _order int")
    counts = alerts.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("record_id").alias("distinct_records"),
        F.count_if(F.col("description").isNull()).alias("null_descriptions"))
    return (F.broadcast(checks).join(counts, "check_name", "left")
            .select("check_name", "source_table",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("alerts", "distinct_records", "null_descriptions")],
                    "_order")
            .orderBy("_order").drop("_order"))


def staging_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows in, rows staged and rows dropped."""
    staged = {
        RAW_CANDIDATES: stage_candidates(raw[RAW_CANDIDATES]),
        RAW_APPLICATIONS: stage_applications(raw[RAW_APPLICATIONS]),
        RAW_INTERVIEWS: stage_interviews(raw[RAW_INTERVIEWS]),
    }
    parts = []
    for i, t in enumerate(RAW_TABLES):
        parts.append(raw[t].agg(F.count(F.lit(1)).alias("raw_rows"))
                     .crossJoin(staged[t].agg(F.count(F.lit(1)).alias("staged_rows")))
                     .select(F.lit(t).alias("source_table"), "raw_rows", "staged_rows",
                             (F.col("raw_rows") - F.col("staged_rows")).alias("dropped_rows"),
                             F.lit(i).alias("_order")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.orderBy("_order").drop("_order")


def staging_rejects(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw row staging drops, with the first rule it fails."""
    c = raw[RAW_CANDIDATES]
    cand = c.select(
        F.lit(RAW_CANDIDATES).alias("source_table"), F.col("candidate_id").alias("record_id"),
        "loaded_at",
        F.when(F.col("candidate_id").isNull(), F.lit("null_candidate_id"))
         .when(F.col("full_name").isNull(), F.lit("null_full_name")).alias("reason"))
    a = raw[RAW_APPLICATIONS]
    apps = a.select(
        F.lit(RAW_APPLICATIONS).alias("source_table"), F.col("app_id").alias("record_id"),
        "loaded_at",
        F.when(F.col("app_id").isNull(), F.lit("null_app_id"))
         .when(F.col("candidate_id").isNull(), F.lit("null_candidate_id"))
         .when(~F.coalesce(F.col("role_level").isin(VALID_ROLES), F.lit(False)),
               F.lit("invalid_role_level")).alias("reason"))
    i = raw[RAW_INTERVIEWS]
    invalid = i.where(~F.coalesce(F.col("outcome").isin(VALID_OUTCOMES), F.lit(False))).select(
        F.lit(RAW_INTERVIEWS).alias("source_table"), F.col("interview_id").alias("record_id"),
        "loaded_at", F.lit("invalid_outcome").alias("reason"))
    repeats = _dropped_slot_rows(i).select(
        F.lit(RAW_INTERVIEWS).alias("source_table"), F.col("interview_id").alias("record_id"),
        "loaded_at", F.lit("duplicate_slot").alias("reason"))
    return (cand.where(F.col("reason").isNotNull())
            .unionByName(apps.where(F.col("reason").isNotNull()))
            .unionByName(invalid).unionByName(repeats))


def _dropped_slot_rows(raw_interviews: DataFrame) -> DataFrame:
    """Valid interview rows staging drops as repeats, with their load times.

    The kept row of a slot is one copy of its lowest id; which copy is open,
    so the copy loaded first is taken as the kept one.  Only slots with more than one
    row are joined, and no slot is ever held whole in a task.
    """
    rows = (valid_interviews(raw_interviews).groupBy(*SLOT, "interview_id", "loaded_at")
            .agg(F.count(F.lit(1)).alias("_n")))
    # A struct orders a NULL id, and a NULL load time, lowest.
    first = (rows.groupBy(*[F.col(k).alias(f"_k_{k}") for k in SLOT])
             .agg(F.min(F.struct("interview_id", "loaded_at")).alias("_kept"), F.sum("_n").alias("_all"))
             .where("_all > 1"))
    tagged = rows.join(first, [rows[k].eqNullSafe(first[f"_k_{k}"]) for k in SLOT])
    kept_here = F.struct("interview_id", "loaded_at").eqNullSafe(F.col("_kept"))
    surplus = F.col("_n") - F.when(kept_here, 1).otherwise(0)
    return repeat_rows(tagged.select(*SLOT, "interview_id", "loaded_at", surplus.alias("_n")), "_n")


def orphan_applications(stg_applications: DataFrame, stg_candidates: DataFrame) -> DataFrame:
    """Staged applications whose candidate_id matches no staged candidate."""
    return stg_applications.join(stg_candidates.select("candidate_id"), "candidate_id",
                                 "left_anti").select(*DECLARED_COLUMNS[RAW_APPLICATIONS])


def orphan_interviews(stg_interviews: DataFrame, stg_applications: DataFrame) -> DataFrame:
    """Staged interviews whose app_id matches no staged application (NULL never does)."""
    return stg_interviews.join(stg_applications.select("app_id"), "app_id",
                               "left_anti").select(*DECLARED_COLUMNS[RAW_INTERVIEWS])


def repeated_raw_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Ids occurring in more than one raw row, with copies and distinct versions."""
    parts = []
    for t in RAW_TABLES:
        key = RAW_KEYS[t]
        cols = DECLARED_COLUMNS[t]
        versions = (raw[t].where(F.col(key).isNotNull())
                    .groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows")))
        per_key = versions.groupBy(key).agg(
            F.sum("_rows").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("versions"))
        parts.append(per_key.where(F.col("copies") > 1).select(
            F.lit(t).alias("source_table"), F.col(key).alias("record_id"),
            "copies", "versions"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def raw_null_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: rows, NULLs and, for text, blank values."""
    parts = []
    for t in RAW_TABLES:
        schema = RAW_SCHEMAS[t]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in schema:
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
            if f.dataType.simpleString() == "string":
                aggs.append(F.count_if(is_blank(f.name)).alias(f"b_{f.name}"))
        one = raw[t].agg(*aggs)
        entries = []
        for f in schema:
            blank = (F.col(f"b_{f.name}") if f.dataType.simpleString() == "string"
                     else F.lit(None).cast("long"))
            entries.append(F.struct(F.lit(f.name).alias("column_name"),
                                    F.col(f"n_{f.name}").alias("nulls"),
                                    blank.alias("blanks")))
        parts.append(one.select(F.lit(t).alias("source_table"), F.col("_rows").alias("rows"),
                                F.explode(F.array(*entries)).alias("_c"))
                     .select("source_table", "_c.column_name", "rows", "_c.nulls", "_c.blanks"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# The categorical columns of the raw tables and the values staging accepts
# (None: staging accepts every value).
CATEGORY_COLUMNS = [
    (RAW_CANDIDATES, "source", None),
    (RAW_APPLICATIONS, "role_level", VALID_ROLES),
    (RAW_INTERVIEWS, "outcome", VALID_OUTCOMES),
]


def raw_category_values(raw: dict[str, DataFrame]) -> DataFrame:
    """Every stored value of each categorical column, its frequency and acceptance."""
    parts = []
    for t, col, allowed in CATEGORY_COLUMNS:
        accepted = (F.lit(True) if allowed is None
                    else F.coalesce(F.col("value").isin(allowed), F.lit(False)))
        parts.append(raw[t].groupBy(F.col(col).alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(t).alias("source_table"), F.lit(col).alias("column_name"),
                             "value", "rows", accepted.alias("accepted")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_volume_by_day(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows loaded per raw table and UTC load day, with distinct ids among them."""
    parts = []
    for t in RAW_TABLES:
        parts.append(raw[t].groupBy(utc_date("loaded_at").alias("load_day")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(RAW_KEYS[t]).alias("distinct_ids"))
            .select(F.lit(t).alias("source_table"), "load_day", "row_count", "distinct_ids"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_arrivals(raw: dict[str, DataFrame], min_lag_days: int = 30) -> DataFrame:
    """Raw rows loaded more than ``min_lag_days`` after the date they describe."""
    own = {
        RAW_CANDIDATES: F.col("profile_created_date"),
        # greatest() skips NULLs, so it is the later non-NULL date.
        RAW_APPLICATIONS: F.greatest("applied_date", "decision_date"),
        RAW_INTERVIEWS: F.col("interview_date"),
    }
    parts = []
    for t in RAW_TABLES:
        rows = raw[t].select(F.lit(t).alias("source_table"),
                             F.col(RAW_KEYS[t]).alias("record_id"),
                             own[t].alias("own_date"), "loaded_at")
        lag = F.datediff(utc_date("loaded_at"), F.col("own_date")).cast("long")
        parts.append(rows.withColumn("lag_days", lag)
                     .where(F.col("lag_days") > F.lit(min_lag_days)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dq_mart_repeated_applications(mart: DataFrame) -> DataFrame:
    """Applications split over several mart rows by conflicting raw records."""
    return (mart.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("mart_rows"),
        F.count_distinct("candidate_id").alias("candidate_ids"),
        F.sum("passed_interview_count").cast("long").alias("total_passes"))
        .where(F.col("mart_rows") > 1))


def dq_interview_before_application_job(spark: SparkSession, folder: str) -> DataFrame:
    return dq_interview_before_application(read_raw(spark, folder, RAW_INTERVIEWS),
                                           read_raw(spark, folder, RAW_APPLICATIONS))


def dq_decision_before_application_job(spark: SparkSession, folder: str) -> DataFrame:
    return dq_decision_before_application(read_raw(spark, folder, RAW_APPLICATIONS))


def dq_duplicate_interview_job(spark: SparkSession, folder: str) -> DataFrame:
    return dq_duplicate_interview(read_raw(spark, folder, RAW_INTERVIEWS))


def dq_alert_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    # The summary needs no ids, so it reads the unnumbered log.
    return dq_alert_summary(unnumbered_alerts(read_raw_tables(spark, folder)))


def staging_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging_row_counts(read_raw_tables(spark, folder))


def orphan_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_applications(stage_applications(read_raw(spark, folder, RAW_APPLICATIONS)),
                               stage_candidates(read_raw(spark, folder, RAW_CANDIDATES)))


def orphan_interviews_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_interviews(stage_interviews(read_raw(spark, folder, RAW_INTERVIEWS)),
                             stage_applications(read_raw(spark, folder, RAW_APPLICATIONS)))


def repeated_raw_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_raw_keys(read_raw_tables(spark, folder))


def raw_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_null_profile(read_raw_tables(spark, folder))


def raw_category_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_category_values(read_raw_tables(spark, folder))


def load_volume_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_volume_by_day(read_raw_tables(spark, folder))


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(read_raw_tables(spark, folder))


def dq_mart_repeated_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_tables(spark, folder)
    return dq_mart_repeated_applications(
        dm_hiring_process(raw[RAW_CANDIDATES], raw[RAW_APPLICATIONS], raw[RAW_INTERVIEWS]))
