"""Session helpers: a local session for scripts and tests, and the shared
folder that jobs use to cut lineage and to keep their output tables.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir``; it is only chosen here when that setting is unset
and Spark runs in local mode.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "parcelcap") -> SparkSession:
    """A local session with adaptive execution and the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Folders chosen for local sessions that name no shared folder, by application.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``. When it is unset and Spark runs in
    local mode, a new folder under the system temporary folder is taken for
    this application and registered as the checkpoint folder; on a cluster
    an unset setting is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    app = sc.applicationId
    if app not in _LOCAL_FOLDERS:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="parcelcap-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        _LOCAL_FOLDERS[app] = folder
    return _LOCAL_FOLDERS[app]


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage,
    so a lost executor re-reads the saved partitions instead of re-running
    the plan that made them."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` checkpointed, and its number of rows, counted while they are saved."""
    observed = Observation()
    saved = checkpointed(df.observe(observed, F.count(F.lit(1)).alias("rows")))
    return saved, observed.get["rows"]


# Version of the kept tables' layout and stream state. A change of a kept
# table's schema or of a stream's stateful plan takes a new version, so a
# new release never resumes from state written by an incompatible plan.
TABLES_LAYOUT = "v3"


def job_folder(spark: SparkSession, job: str, source: str, rules: str = "") -> str:
    """Stable folder for the tables a job keeps for one source location.

    Reruns of the same job over the same source use the same folder, so
    they replace rather than duplicate their earlier output, and streams
    and incremental tables resume from it. Tables whose rows depend on
    the configuration pass its ``rules_key``: other rules, another folder.
    """
    place = getattr(source, "location", source)
    digest = hashlib.sha1(os.path.abspath(place).encode("utf-8")).hexdigest()[:12]
    base = shared_dir(spark)
    return "/".join(filter(None, [f"{base.rstrip('/')}/parcelcap-tables/{TABLES_LAYOUT}/{job}/{digest}", rules]))
