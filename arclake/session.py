"""Session settings and shared working folders.

Jobs that cut lineage or keep state (iterative graph jobs, streams,
snapshot writes) need a folder every executor can reach.  The cluster names
it in ``spark.checkpoint.dir``; we read it from the session and only create
subfolders below it.  A caller that runs without a cluster (tests, local
tries) sets that option before calling.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings that suit these jobs at any size.  Adaptive execution coalesces
#: small shuffle partitions, splits skewed join partitions (the crossover
#: event holds a large share of all roster rows) and turns joins into
#: broadcasts only when the measured side is below the broadcast threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set :data:`RECOMMENDED_CONF` on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    A local session without one gets a scratch folder of its own.  On a
    cluster it raises instead: a machine-local folder would break as soon
    as an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session has no cluster folder; its own scratch folder is
        # shared by every task of the single JVM.
        import tempfile

        root = tempfile.mkdtemp(prefix="arclake-local-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_WORK_DIRS: set[str] = set()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/arclake/{name}-{uuid.uuid4().hex[:12]}"
    _WORK_DIRS.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`work_dir` named in this process, once no
    table read from it is needed any more."""
    if folder not in _WORK_DIRS:
        raise ValueError("only folders named by work_dir in this process can be discarded")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _WORK_DIRS.discard(folder)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable in the workers of a local session.

    Jobs that run Python on executors (fetching, Unicode name keys) need
    ``arclake`` there.  On a cluster it is shipped at submit time
    (``--py-files``); a local session gets a zip of the package folder
    (default: ``arclake`` itself) through ``addPyFile``, once per application.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    package = os.path.abspath(package_dir or os.path.dirname(os.path.abspath(__file__)))
    key = (sc.applicationId, package)
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    name = os.path.basename(package)
    target = os.path.join(tempfile.mkdtemp(prefix="arclake-pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(package):
            for file in files:
                if file.endswith(".py"):
                    path = os.path.join(folder, file)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared checkpoint folder, for intermediates read several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
