"""Publishing and reading the star schema.

Publishing writes a complete new version of all five tables (dimensions first, then the fact)
under ``<target>/v=<version>/<table>`` and only then commits it with an empty marker file
``<target>/_commits/<version>``; versions sort by commit time.  A reader always sees one
complete load: a failed load leaves the previous version current, and a rerun replaces the
content instead of adding rows.  A load removes the version it replaces if the same process
wrote it; other old versions are left for a retention job.

A version can continue earlier ones: beside its own rows of a table, ``_earlier/<table>`` names the
folders whose rows it takes over, so adding a few rows doesn't rewrite a large table.

``publish_jdbc`` writes the same tables to a relational database in 10,000-row batches,
replacing earlier content (Spark's JDBC writer in overwrite mode).
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillpoint.schema import PUBLISH_ORDER, STAR_TABLES

COMMITS = "_commits"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _hadoop_fs(spark, path)
    fs.create(p, False).close()


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path`` in full."""
    return "_SUCCESS" in _list_names(spark, path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder or marker that the calling load has itself written."""
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


def current_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest committed version under ``target``, or None before any load."""
    commits = [n for n in _list_names(spark, f"{target.rstrip('/')}/{COMMITS}")
               if not n.startswith((".", "_"))]
    return f"{target.rstrip('/')}/v={max(commits)}" if commits else None


def new_stamp(after: str | None = None) -> str:
    """Name of a new version: the time in milliseconds, but later than the version folder ``after``."""
    last = int(after.rsplit("/v=", 1)[1].split("-")[0]) if after else 0
    return f"{max(int(time.time() * 1000), last + 1):015d}-{uuid.uuid4().hex[:12]}"


def table_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders that hold a table's rows in the version ``root``: its own, if any, and those that
    it takes over."""
    names = _list_names(spark, f"{root}/_earlier")
    earlier = [r["folder"] for r in spark.read.json(f"{root}/_earlier/{name}").collect()] if name in names else []
    return earlier + [f"{root}/{name}"] * (name in _list_names(spark, root))


def take_over(spark: SparkSession, root: str, name: str, folders: list[str]) -> None:
    """Make the rows in ``folders`` part of the version ``root``."""
    spark.createDataFrame([(f,) for f in folders], "folder string").coalesce(1).write.json(f"{root}/_earlier/{name}")


def commit(spark: SparkSession, target: str, root: str) -> None:
    """Make the written version ``root`` the current one."""
    _touch(spark, f"{target.rstrip('/')}/{COMMITS}/{root.rsplit('/v=', 1)[1]}")


def continue_version(spark: SparkSession, version: str, target: str) -> str:
    """Publish the tables of another warehouse's ``version`` under ``target`` without copying them."""
    root = f"{target.rstrip('/')}/v={new_stamp()}"
    for name in PUBLISH_ORDER:
        take_over(spark, root, name, table_folders(spark, version, name))
    commit(spark, target, root)
    return root


def publish_star(spark: SparkSession, tables: dict[str, DataFrame], target: str,
                 *, run_id: str | None = None) -> str:
    """Write the five tables as a new version (dimensions first, fact last), then commit it.
    Versions are named by commit time, so the newest commit is the current one.  Returns the
    version folder."""
    stamp = f"{int(time.time() * 1000):015d}-{run_id or uuid.uuid4().hex[:12]}"
    root = f"{target.rstrip('/')}/v={stamp}"
    for name in PUBLISH_ORDER:
        tables[name].write.mode("errorifexists").parquet(f"{root}/{name}")
    _touch(spark, f"{target.rstrip('/')}/{COMMITS}/{stamp}")
    return root


_OPENED: dict[tuple[str, str], dict[str, DataFrame]] = {}


def read_published(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The five tables of the current version, read with their declared schemas.  A committed
    version never changes, so the opened tables are kept per session and version."""
    root = current_version(spark, target)
    if root is None:
        raise FileNotFoundError(f"no published warehouse under {target}")
    key = (spark.sparkContext.applicationId, root)
    if key not in _OPENED:
        _OPENED[key] = {name: spark.read.schema(table_schema(name)).parquet(*table_folders(spark, root, name))
                        for name in PUBLISH_ORDER}
    return dict(_OPENED[key])


def table_schema(name: str) -> str:
    """DDL schema of a published table."""
    return ", ".join(f"`{c}` {t}" for c, t in STAR_TABLES[name])


def publish_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                 *, batch_size: int = 10_000) -> None:
    """Replace the five tables in a database over JDBC, dimensions first, in batches of
    ``batch_size`` rows per insert round trip."""
    props = dict(properties or {})
    for name in PUBLISH_ORDER:
        (tables[name].write.mode("overwrite")
            .option("batchsize", str(batch_size))
            .option("truncate", "false")
            .jdbc(url, name, properties=props))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the input files' names, sizes and modification times: a published result
    derived from these inputs is reused only while none of them changed."""
    h = hashlib.sha256()
    for path in sorted(paths):
        fs, p = _hadoop_fs(spark, path)
        for status in sorted(fs.listStatus(p), key=lambda s: s.getPath().toString()):
            h.update(status.getPath().toString().encode())
            h.update(str(status.getLen()).encode())
            h.update(str(status.getModificationTime()).encode())
    return h.hexdigest()[:24]


_LOCAL_FOLDER: list[str] = []


def _local_session_folder() -> str:
    if not _LOCAL_FOLDER:
        _LOCAL_FOLDER.append(tempfile.mkdtemp(prefix="tillpoint-"))
    return _LOCAL_FOLDER[0]


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder for written intermediate tables: ``spark.tillpoint.warehouse.dir`` if set,
    else under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).  Only a
    local-mode session without either falls back to a temporary folder of its own."""
    base = spark.conf.get("spark.tillpoint.warehouse.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            base = spark.sparkContext.getCheckpointDir()
        if not base and spark.sparkContext.master.startswith("local"):
            # a single-machine session has no shared storage to name; use a folder of its own
            base = _local_session_folder()
        if not base:
            raise RuntimeError("set spark.checkpoint.dir (a shared folder) or "
                               "spark.tillpoint.warehouse.dir")
        base = f"{base.rstrip('/')}/tillpoint"
    return f"{base.rstrip('/')}/{name}"


def register_views(spark: SparkSession, target: str, prefix: str = "") -> list[str]:
    """Register the current version's five tables as temporary views (named as the tables,
    with an optional prefix), so reports can also be written in SQL with ``spark.sql``."""
    names = []
    for name, df in read_published(spark, target).items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
