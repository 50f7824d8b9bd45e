"""Reading and writing the Parquet tables of the sales model.

A table lives at ``<folder>/<name>.parquet``. Writes go to a fresh sibling
folder first and are switched in only after the write succeeded, so a job
stopped half-way never leaves a half-written table under the real name.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths of what lies in a folder, in name order; none if it does not exist."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(f"{path}/{status.getPath().getName()}" for status in fs.listStatus(jpath))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; ``target`` must not exist, its parent may be missing."""
    jsource, fs = _fs(spark, source)
    jtarget, _ = _fs(spark, target)
    fs.mkdirs(jtarget.getParent())
    if fs.exists(jtarget) or not fs.rename(jsource, jtarget):
        raise OSError(f"cannot move {source} to {target}")


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet and return its number of rows, counted by the same job."""
    # A counter before a range repartition would also see its sampling pass.
    seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(seen.get["rows"])


def stage_table(df: DataFrame, folder: str, name: str, sort_by: list[str] | None = None) -> tuple[str, int]:
    """Write ``df`` to a fresh staging folder beside table ``name`` and return
    (staging path, rows written). The count is taken while writing, so the
    rows are computed once. Nothing under the real name changes.

    With ``sort_by`` the files are range-partitioned and sorted on those keys,
    so each file holds one key range and Parquet statistics allow row-group
    skipping.
    """
    target = table_path(folder, name)
    staging = f"{target}.{uuid.uuid4().hex}.tmp"
    out = df
    if sort_by:
        out = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    return staging, write_counted(out, staging)


def write_table(df: DataFrame, folder: str, name: str, sort_by: list[str] | None = None) -> str:
    """Replace table ``name`` in ``folder`` with ``df``.

    The rows are written to ``<name>.parquet.<id>.tmp`` and renamed into place,
    replacing the earlier table only after every task has finished.
    """
    return write_table_counted(df, folder, name, sort_by)[0]


def stored_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``write_table``, then the table as read back."""
    write_table(df, folder, name)
    return read_table(df.sparkSession, folder, name)


def write_table_counted(
    df: DataFrame, folder: str, name: str, sort_by: list[str] | None = None
) -> tuple[str, int]:
    """``write_table`` that also returns the number of rows written."""
    staging, rows = stage_table(df, folder, name, sort_by)
    target = table_path(folder, name)
    swap_in(df.sparkSession, staging, target)
    return target, rows


def discard_staging(spark: SparkSession, staging: str) -> None:
    """Remove a staging folder that this process wrote and will not use."""
    jpath, fs = _fs(spark, staging)
    if not str(staging).endswith(".tmp"):
        raise ValueError(f"not a staging folder: {staging}")
    fs.delete(jpath, True)


def swap_in(spark: SparkSession, staging: str, target: str) -> None:
    """Move a finished staging folder to ``target``, removing the old table.

    The staging folder and the replaced table were both written by this
    library for ``target``; nothing else is removed.
    """
    jtarget, fs = _fs(spark, target)
    jstaging, _ = _fs(spark, staging)
    if fs.exists(jtarget):
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}.{uuid.uuid4().hex}.old")
        if not fs.rename(jtarget, old):
            raise OSError(f"cannot move aside {target}")
        if not fs.rename(jstaging, jtarget):
            fs.rename(old, jtarget)
            raise OSError(f"cannot move {staging} to {target}")
        fs.delete(old, True)
    elif not fs.rename(jstaging, jtarget):
        raise OSError(f"cannot move {staging} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (a run marker), replacing an earlier one."""
    jpath, fs = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None when it does not exist."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def files_fingerprint(spark: SparkSession, paths: str | list[str]) -> str:
    """An identity of the files under folders, globs or file paths: a digest of
    every file's path, length and modification time."""
    lines = []
    for path in [paths] if isinstance(paths, str) else paths:
        jpath, fs = _fs(spark, path)
        for match in fs.globStatus(jpath) or []:
            files = fs.listFiles(match.getPath(), True)
            while files.hasNext():
                f = files.next()
                lines.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    if not lines:
        raise FileNotFoundError(f"no files under {paths}")
    return hashlib.sha256("\n".join(sorted(lines)).encode()).hexdigest()


def shared_folder(spark: SparkSession, paths: str | list[str]) -> str:
    """The deepest folder that holds all files of the given folders, globs and
    file paths, as an absolute path without scheme."""
    folders = []
    for path in [paths] if isinstance(paths, str) else paths:
        jpath, fs = _fs(spark, path)
        full = str(fs.makeQualified(jpath).toUri().getPath())
        fixed = re.split(r"[*?\[{]", full)[0]
        is_folder = fixed == full and fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()
        folders.append(full if is_folder else posixpath.dirname(fixed))
    return posixpath.commonpath(folders)
