"""Declared schemas and the fixed value lists of the warehouse."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_CANDIDATES = "raw_candidates"
RAW_APPLICATIONS = "raw_applications"
RAW_INTERVIEWS = "raw_interviews"
RAW_TABLES = (RAW_CANDIDATES, RAW_APPLICATIONS, RAW_INTERVIEWS)
# Further exports that some reports read: job openings, and who applied for and interviewed on what.
RAW_OPENINGS = "raw_openings"
APPLICATION_OPENINGS = "raw_application_openings"
INTERVIEW_PANELS = "raw_interview_panels"

SALARY_TYPE = DecimalType(38, 9)

CANDIDATE_FIELDS = [
    StructField("candidate_id", LongType()),
    StructField("full_name", StringType()),
    StructField("source", StringType()),
    StructField("profile_created_date", DateType()),
]
APPLICATION_FIELDS = [
    StructField("app_id", LongType()),
    StructField("candidate_id", LongType()),
    StructField("role_level", StringType()),
    StructField("applied_date", DateType()),
    StructField("decision_date", DateType()),
    StructField("expected_salary", SALARY_TYPE),
]
INTERVIEW_FIELDS = [
    StructField("interview_id", LongType()),
    StructField("app_id", LongType()),
    StructField("interview_date", DateType()),
    StructField("outcome", StringType()),
]
OPENING_FIELDS = [
    StructField("opening_id", LongType()),
    StructField("role_level", StringType()),
    StructField("opened_date", DateType()),
    StructField("positions", LongType()),
]
LOADED_AT = StructField("loaded_at", TimestampType())

# Raw tables as landed: the declared columns plus the load time set by the loader, which the
# two link tables lack.
RAW_SCHEMAS = {
    RAW_CANDIDATES: StructType(CANDIDATE_FIELDS + [LOADED_AT]),
    RAW_APPLICATIONS: StructType(APPLICATION_FIELDS + [LOADED_AT]),
    RAW_INTERVIEWS: StructType(INTERVIEW_FIELDS + [LOADED_AT]),
    RAW_OPENINGS: StructType(OPENING_FIELDS + [LOADED_AT]),
    APPLICATION_OPENINGS: StructType([StructField("app_id", LongType()), StructField("opening_id", LongType())]),
    INTERVIEW_PANELS: StructType([StructField("interview_id", LongType()), StructField("interviewer_id", LongType()),
                                  StructField("stage", StringType())]),
}
# The declared business columns of each raw table, without loaded_at.
DECLARED_COLUMNS = {
    RAW_CANDIDATES: [f.name for f in CANDIDATE_FIELDS],
    RAW_APPLICATIONS: [f.name for f in APPLICATION_FIELDS],
    RAW_INTERVIEWS: [f.name for f in INTERVIEW_FIELDS],
}
# Natural key of each raw table.
RAW_KEYS = {
    RAW_CANDIDATES: "candidate_id",
    RAW_APPLICATIONS: "app_id",
    RAW_INTERVIEWS: "interview_id",
}

ALERT_SCHEMA = StructType([
    StructField("alert_id", LongType()),
    StructField("check_name", StringType()),
    StructField("source_table", StringType()),
    StructField("record_id", LongType()),
    StructField("description", StringType()),
])

# Role levels accepted by staging, with their seniority order.
ROLE_LEVELS = [("Junior", 1), ("Senior", 2), ("Executive", 3)]
VALID_ROLES = [name for name, _ in ROLE_LEVELS]

# Interview outcomes accepted by staging.
VALID_OUTCOMES = ["Passed", "Rejected", "No Show"]
PASSED = "Passed"
NO_SHOW = "No Show"

# Interview stages in the order that an application passes through them.
STAGES = ["Phone Screen", "Technical", "Team", "Final"]

# Sourcing channels the ATS is meant to use (staging does not enforce them).
KNOWN_SOURCES = ["LinkedIn", "Referral", "Career Page", "Job Board"]

# The Unicode White_Space characters, stripped from both ends of names and sources.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
