"""A version of the hiring mart for people who may not know who the candidates are."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.model import mart_from_folder
from hirelake.runtime import fresh_database
from hirelake.sources.catalog import replace_table

SHARED_COLUMNS = ["candidate_key", "app_key", "candidate_source", "role_level", "applied_year", "pipeline_status",
                  "days_to_decision", "passed_interview_count"]
# The fewest candidates that a released group has.
LEAST_CANDIDATES = 5


def _key(kind: str, identity: str) -> Column:
    """HMAC-SHA-256 of an id, under the key whose two paddings the row carries."""
    message = F.encode(F.concat(F.lit(f"{kind}:"), F.col(identity).cast("string")), "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.col("_inner"), message), 256))
    return F.sha2(F.concat(F.col("_outer"), inner), 256)


def share_hiring_mart(mart: DataFrame, secret: bytes, least_candidates: int = LEAST_CANDIDATES) -> DataFrame:
    """The mart with keys instead of ids, without names, salaries, exact dates and small groups.

    Rows equal in source, role level and year of application form a group, which is released
    if it has at least ``least_candidates`` candidates.  The same secret gives the same keys in every
    run; whoever does not know it cannot tell ids from keys, even by trying all ids.
    """
    group = ["candidate_source", "role_level", "applied_year"]
    rows = mart.withColumn("applied_year", F.year("applied_date"))
    released = (rows.groupBy(*group).agg(F.count_distinct("candidate_id").alias("_candidates"))
                .where(F.col("_candidates") >= least_candidates).select(*[F.col(name).alias(f"_{name}") for name in group]))
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in group]
    padded = (secret if len(secret) <= 64 else hashlib.sha256(secret).digest()).ljust(64, b"\0")
    # A table of one row: as literals, these would show in query plans and event logs.
    paddings = mart.sparkSession.createDataFrame(
        [tuple(bytes(byte ^ pad for byte in padded) for pad in (0x36, 0x5C))], "_inner binary, _outer binary")
    return (rows.join(released, same, "left_semi").crossJoin(F.broadcast(paddings))
            .withColumns({"candidate_key": _key("candidate", "candidate_id"), "app_key": _key("application", "app_id")})
            .select(*SHARED_COLUMNS))


def share_hiring_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the shared mart under a secret of its own, which is forgotten afterwards."""
    return replace_table(share_hiring_mart(mart_from_folder(spark, folder), secrets.token_bytes(32)),
                         f"{fresh_database(spark, 'shared')}.shared_hiring_mart")
