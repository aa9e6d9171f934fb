"""Session defaults and the shared work area.

Intermediate and published tables live under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only a local session without it gets a private folder.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Private work folders of local sessions that name no checkpoint folder, by
# application id.  The setting cannot change once a session runs.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", app: str = "plantload", **conf: str) -> SparkSession:
    """A session with adaptive execution on; extra ``conf`` entries win."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a fresh private folder; a cluster
    session must name shared storage and fails otherwise.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="plantload-")
        root = _LOCAL_ROOTS[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs."""
    tag = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/plantload/{job}/{tag}"


# Steps written in this process: (application, plan hash) -> [(plan, digest
# of its input files' names, sizes and times, the written step, its folder)].
# A second report over unchanged files reads the step instead of writing it again.
_WRITTEN: dict[tuple[str, int], list] = {}
_KEPT: list[DataFrame] = []


def _input_state(df: DataFrame) -> str:
    """A digest of the folders that ``df`` reads: names, sizes and times of their files."""
    jvm, jsc = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc
    files = sorted(df.inputFiles())
    seen = list(files)
    for folder in sorted({f.rpartition("/")[0] for f in files}):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder))
        listed = jvm.org.apache.commons.lang3.ArrayUtils.toString(path.getFileSystem(jsc.hadoopConfiguration()).listStatus(path))
        seen.append(re.sub(r"access_time=\d+", "", listed))
    return hashlib.sha256("\0".join(seen).encode()).hexdigest()


def reused(df: DataFrame) -> DataFrame:
    """Writes a step that several branches of a plan read, and reads it back.

    The step lands as a Parquet table in a fresh folder of the shared work
    area, so it is computed once, later plans start from a file scan (short
    lineage, small plans, pushdown into the scan), and a lost executor costs
    a re-read instead of a recomputation of everything before the step.
    The same plan over unchanged input files is written once, until
    :func:`release_steps` lets go of it.
    """
    if getattr(df, "_written_step", False):
        return df
    spark = df.sparkSession
    files = _input_state(df)
    key = (spark.sparkContext.applicationId, df.semanticHash())
    for source, source_files, written, _ in _WRITTEN.get(key, []):
        if source_files == files and df.sameSemantics(source):
            return written
    path = f"{checkpoint_root(spark)}/plantload/steps/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out._written_step = True
    _WRITTEN.setdefault(key, []).append((df, files, out, path))
    return out


def kept(df: DataFrame) -> DataFrame:
    """Keeps a small derived step in executor memory, spilling to disk.

    For aggregates built on written steps: their plans are short, so keeping
    them costs no large plan, and a lost block is recomputed from the
    written step below it.
    """
    from pyspark import StorageLevel

    _KEPT.append(df.persist(StorageLevel.MEMORY_AND_DISK))
    return df


def expect_long_rows(spark: SparkSession) -> None:
    """Lets Parquet files be written in little memory where a row holds millions of run ids.

    By default a writer looks at the size of its pages and row groups after 100 rows at the
    earliest; here it does so from the first row on, unless the session says otherwise.
    """
    for setting in ("parquet.page.size.row.check.min", "parquet.block.size.row.check.min"):
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, "1")


def release_steps(spark: SparkSession) -> None:
    """Ends a run: deletes the steps that this process wrote and frees what it kept in memory.

    Call it once the run's results are saved; results that still read the
    steps can't be computed afterwards.
    """
    while _KEPT:
        _KEPT.pop().unpersist()
    jvm, app = spark.sparkContext._jvm, spark.sparkContext.applicationId
    for key in [k for k in _WRITTEN if k[0] == app]:
        for *_, folder in _WRITTEN.pop(key):
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
