"""Where a deployment keeps its tables.

One root holds every table of the retention application, each in its own
folder so no reader of one table ever sees another's rows:

    trips/        the trip log, partitioned by filed day (raw records)
    registry/     first-seen registry snapshots, version=K/
    daily/        daily summary, partitioned by start_date
    retention/horizon=N/   retention stage N, partitioned by start_date
    final/        the final retention table written by a backfill
    landing/trips/       parsed landing rows, partitioned by start_date
    landing/quarantine/  invalid landing lines, partitioned by start_date
    landing/counts/      valid and quarantined line counts per file
    progress/     markers of days a day-by-day run has completed
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from velocohort.sources.files import join
from velocohort.sources.schemas import PARTITION_COL


@dataclass(frozen=True)
class Warehouse:
    root: str
    fmt: str = "parquet"
    # Another location for the trip log, when it is shared with other warehouses.
    trip_log: str | None = None
    # Name of the day folders (``<name>=YYYY-MM-DD``); rows read back always call the day start_date.
    partition_col: str = PARTITION_COL

    @property
    def trips(self) -> str:
        return self.trip_log or join(self.root, "trips")

    @property
    def registry(self) -> str:
        return join(self.root, "registry")

    @property
    def daily(self) -> str:
        return join(self.root, "daily")

    @property
    def stages(self) -> str:
        """Root of all stages; stage N is its ``horizon=N`` folder."""
        return join(self.root, "retention")

    def stage(self, horizon: int) -> str:
        return join(self.stages, f"horizon={int(horizon)}")

    @property
    def final(self) -> str:
        return join(self.root, "final")

    @property
    def landed(self) -> str:
        return join(self.root, "landing", "trips")

    @property
    def quarantine(self) -> str:
        return join(self.root, "landing", "quarantine")

    @property
    def line_counts(self) -> str:
        return join(self.root, "landing", "counts")

    @property
    def progress(self) -> str:
        return join(self.root, "progress")


def shared_base(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the context's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")
    return base


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the cluster's shared ``spark.checkpoint.dir``.

    The checkpoint folder is the one place every executor can reach, so jobs
    that cut lineage or stage intermediate tables write there, never to a
    machine-local temporary folder.
    """
    return join(shared_base(spark), "velocohort", f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df):
    """``df.checkpoint()`` into the session's shared ``spark.checkpoint.dir``.

    Used where a job overwrites files its own plan reads: the checkpoint
    materialises the rows on shared storage first, so the write no longer
    depends on the files it replaces, and a lost executor recomputes nothing.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_base(spark))
    return df.checkpoint(eager=True)
