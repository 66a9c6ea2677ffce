"""Session settings and shared storage locations for warehouse jobs.

Jobs never choose where the cluster keeps its files: reliable checkpoints go to
the folder the session names in ``spark.checkpoint.dir`` and written tables go
under ``spark.sql.warehouse.dir``.  Only a local-mode session without a
checkpoint folder gets a private one, so tests and laptops run unconfigured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every warehouse job relies on: adaptive execution re-plans joins and
# splits skewed partitions (the pooled placeholder candidate and application are
# hot keys), and a UTC session keeps day boundaries of load times stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "hirelake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    A local-mode session with neither gets a fresh private folder; a cluster
    session with neither is an error, since a node-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and _is_local(spark):
        configured = tempfile.mkdtemp(prefix="hirelake-checkpoint-")
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where managed tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the warehouse root for one run's output."""
    return f"{warehouse_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, purpose: str) -> str:
    """Create a new empty database, stored in a fresh folder, and return its name."""
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    location = fresh_location(spark, purpose)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
