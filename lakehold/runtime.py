"""Session-level helpers: where jobs keep their tables, checkpoints and scratch data.

Every job writes under a *workspace*: a folder inside the shared checkpoint folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent (a local
session, as in tests) does lakehold create a private folder and register it as the
checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Paths this process created; only these may later be deleted by lakehold.
_CREATED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally only when unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster needs a shared folder for checkpoints"
            )
        root = tempfile.mkdtemp(prefix="lakehold-")
        _CREATED.add(root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder for one job run, unique to it."""
    path = f"{checkpoint_root(spark)}/lakehold/{name}-{uuid.uuid4().hex[:12]}"
    _CREATED.add(path)
    return path


def remember_created(path: str) -> str:
    _CREATED.add(path.rstrip("/"))
    return path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files under a folder, from the file system's own summary."""
    fs, p = _hadoop_path(spark, path)
    return fs.getContentSummary(p).getLength()


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a small text file (a manifest or schema) by rename, so it is never seen half written.

    With ``replace`` False an existing file stays and the call fails, so of two writers one wins.
    """
    fs, p = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not replace and fs.exists(p):
        fs.delete(tmp, False)
        raise FileExistsError(path)
    if fs.exists(p):
        fs.delete(p, False)
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete_created(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if this process created it (or a folder inside one it created)."""
    norm = path.rstrip("/")
    if not any(norm == c or norm.startswith(c + "/") for c in _CREATED):
        return False
    fs, p = _hadoop_path(spark, norm)
    if fs.exists(p):
        fs.delete(p, True)
    return True


def stream_path(spark: SparkSession, path: str) -> str:
    """A path Structured Streaming's file source accepts: a folder, or a glob matching one file."""
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one named input table (``<source_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(source_dir, name))


__all__ = [
    "checkpoint_root",
    "new_workspace",
    "remember_created",
    "path_exists",
    "is_directory",
    "list_dir",
    "make_dirs",
    "ship_package",
    "size_of",
    "write_text",
    "read_text",
    "delete_created",
    "stream_path",
    "session_time_zone",
    "table_path",
    "read_source",
]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the lakehold package importable in executor Python workers.

    Grouped-map functions (``applyInPandas``) live in this package, so workers must
    import it.  When the application was not submitted with the package on
    ``--py-files``, it is zipped once per application into the shared checkpoint folder
    and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    target = f"{root}/lakehold/pyfiles-{app}-{uuid.uuid4().hex[:6]}.zip"
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        tmp_zip = tempfile.mkdtemp(prefix="lakehold-zip-")
        local_zip = os.path.join(tmp_zip, "lakehold.zip")
    else:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        local_zip = local
    with zipfile.ZipFile(local_zip, "w", zipfile.ZIP_DEFLATED) as zf:
        base = os.path.dirname(pkg_dir)
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, base))
    if local_zip != local:
        fs, p = _hadoop_path(spark, target)
        fs.copyFromLocalFile(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(local_zip), p)
    _CREATED.add(target)
    sc.addPyFile(target)
    _SHIPPED.add(app)
