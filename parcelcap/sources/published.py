"""Tables that are replaced as a whole: readers get the old rows or the new ones.

Such a table has two copies and a list of notes. A new version is written over
the copy that nobody is sent to, and then one note is added that names it.
Readers follow the newest note. Spark puts a note's single file in place in one
step, so a stop at any point leaves the old table or the new one, and a reader
that has already started keeps the copy it reads until the next but one version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_NOTE = "version long, detail string"


def newest_note(spark: SparkSession, path: str) -> Row | None:
    """Version and detail of the table that readers of ``path`` get; None before the first one."""
    try:
        notes = spark.read.schema(_NOTE).parquet(f"{path}/notes")
    except AnalysisException:
        return None
    return notes.orderBy(F.desc("version")).first()


def copy_folder(path: str, version: int) -> str:
    return f"{path}/copy-{version % 2}"


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the present version of the table at ``path``."""
    note = newest_note(spark, path)
    if note is None:
        raise FileNotFoundError(f"no table was published at {path}")
    return copy_folder(path, note["version"])


def publish(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), detail: str | None = None) -> str:
    """Replace the table at ``path`` with ``df``, which may read the table itself. Returns the new folder."""
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported table format {fmt!r}")
    spark = df.sparkSession
    note = newest_note(spark, path)
    version = 0 if note is None else note["version"] + 1
    folder = copy_folder(path, version)
    options = {"header": "true"} if fmt == "csv" else {}
    # Partitions of an older version must not stay, whatever the session's setting.
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**options).partitionBy(*partition_by).format(fmt).save(folder)
    spark.createDataFrame([(version, detail)], _NOTE).coalesce(1).write.mode("append").parquet(f"{path}/notes")
    return folder
