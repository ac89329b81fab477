"""Small file-system helpers over Hadoop's FileSystem, so any Spark-supported store works."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one visible data file."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return False
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and work tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's tables under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/oncelog-{name}-{uuid.uuid4().hex[:12]}"
    make_dirs(spark, path)
    return path


def set_times(spark: SparkSession, path: str, mtime_ms: int) -> None:
    """Set a file's modification time, the order in which a file stream sees it."""
    fs, jpath = _fs_and_path(spark, path)
    fs.setTimes(jpath, int(mtime_ms), -1)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _fs_and_path(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(jsrc, jvm.org.apache.hadoop.fs.Path(dst)))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path`` (recursively), skipping hidden and marker files."""
    fs, jpath = _fs_and_path(spark, path)
    out = []
    if not fs.exists(jpath):
        return out
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        p = it.next().getPath()
        if not p.getName().startswith(("_", ".")):
            out.append(p.toString())
    return sorted(out)


def newest_number(spark: SparkSession, path: str) -> int:
    """The highest number that names a file under ``path``; -1 if none does."""
    names = [file.rsplit("/", 1)[-1] for file in list_data_files(spark, path)]
    return max((int(name) for name in names if name.isdigit()), default=-1)


def count_entries(spark: SparkSession, path: str) -> int:
    """How many files and folders lie directly under ``path``; 0 if it doesn't exist."""
    fs, jpath = _fs_and_path(spark, path)
    return len(fs.listStatus(jpath)) if fs.exists(jpath) else 0


def list_entries(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders directly under ``path``; none if it doesn't exist."""
    fs, jpath = _fs_and_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def remove_empty(spark: SparkSession, path: str) -> None:
    """Remove a folder that holds nothing any more."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath) and not fs.listStatus(jpath):
        fs.delete(jpath, False)


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file so that readers see all of it or nothing.

    The text goes to a hidden temporary file beside ``path`` and is renamed
    into place, as Spark's own checkpoint logs do; the rename fails (and
    ``False`` is returned) if ``path`` already exists.
    """
    fs, jpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{jpath.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(jpath):
        fs.delete(tmp, False)
        return False
    done = bool(fs.rename(tmp, jpath))
    if not done:
        fs.delete(tmp, False)
    return done


def read_text(spark: SparkSession, path: str) -> str | None:
    """The whole content of a small text file, or ``None`` if there is none."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath) or not fs.isFile(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def newest_batch(spark: SparkSession, path: str) -> int | None:
    """The highest number of the complete ``batch=<number>`` folders under ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    folders = [status.getPath() for status in fs.listStatus(jpath)]
    jvm = spark.sparkContext._jvm
    complete = [f.getName() for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]
    return max((int(name.removeprefix("batch=")) for name in complete if name.startswith("batch=")), default=None)
