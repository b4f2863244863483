"""Where jobs write, and how they recognise finished work.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent and Spark runs in
local mode (a laptop or a test) does the library pick a private temporary
folder for the process. On a cluster without the setting, jobs refuse to run
rather than write to one machine's local disk.

Every attempt to write a result has a folder of its own below the result's
name and stays there; nothing is renamed, which object stores do file by file.
An attempt counts as finished when Spark's output committer has left its
``_SUCCESS`` marker. A job stopped mid-write leaves none, so a restart writes
that result anew and skips the finished ones. ``finished`` tells where a
result is. Results are kept apart by the state of their inputs, so new data
never gets an old result.
"""

from __future__ import annotations

import hashlib
import tempfile
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderlens import __version__

_LOCAL_FALLBACK: dict[str, str] = {}

#: How the folders of attempts start.
ATTEMPT = "attempt-"


def base_dir(spark: SparkSession) -> str:
    """The shared work folder for this session (see module docs)."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="orderlens-")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[app] + "/checkpoints")
    return _LOCAL_FALLBACK[app]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the library version and of every input file's path,
    size and modification time, so a rerun over unchanged inputs finds its
    earlier results and any other run doesn't."""
    h = hashlib.sha256(__version__.encode())
    for path in paths:
        p, fs = _fs(spark, path)
        h.update(path.encode())
        if fs.exists(p):
            files, found = fs.listFiles(p, True), []
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
            h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, inputs: list[str], output_dir: str | None = None) -> str:
    """Output folder of a job over the given inputs: each state of the inputs
    has its own, under ``output_dir`` or else the shared work folder."""
    return f"{output_dir or f'{base_dir(spark)}/orderlens/{job}'}/{input_fingerprint(spark, inputs)}"


def lasting_dir(spark: SparkSession, job: str, sources: list[str]) -> str:
    """Folder of a job that goes on where it stopped: it depends on where the
    sources are, not on what has arrived there."""
    return f"{base_dir(spark)}/orderlens/{job}/{hashlib.sha256(chr(10).join(sources).encode()).hexdigest()[:16]}"


def finished(spark: SparkSession, path: str) -> str | None:
    """Folder of the result named ``path``: its attempt that was finished first, or None."""
    p, fs = _fs(spark, path)
    attempts = [s.getPath().toString() for s in fs.listStatus(p)] if exists(spark, path) else []
    markers = []
    for attempt in attempts:
        marker, _ = _fs(spark, f"{attempt}/_SUCCESS")
        if attempt.rsplit("/", 1)[-1].startswith(ATTEMPT) and fs.exists(marker):
            markers.append((fs.getFileStatus(marker).getModificationTime(), attempt))
    return min(markers)[1] if markers else None


def commit_once(spark: SparkSession, path: str, build, *partition_by: str) -> str:
    """Write ``build()`` as the result named ``path`` unless that is finished; returns its folder."""
    if not finished(spark, path):
        build().write.partitionBy(*partition_by).parquet(f"{path}/{ATTEMPT}{uuid4().hex}")
    return finished(spark, path)


def write_once(spark: SparkSession, path: str, build) -> DataFrame:
    """``commit_once``, then return the written table."""
    return spark.read.parquet(commit_once(spark, path, build))


def read_finished(spark: SparkSession, path: str) -> DataFrame:
    """The finished result named ``path``."""
    folder = finished(spark, path)
    if folder is None:
        raise FileNotFoundError(f"{path} is not finished")
    return spark.read.parquet(folder)


def finished_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished results in ``folder``, in order."""
    p, fs = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    return sorted(n for n in names if finished(spark, f"{folder}/{n}"))


def write_results(
    spark: SparkSession, out_dir: str, results: list[tuple], parallelism: int | None = None
) -> DataFrame:
    """Write each named result as its own Parquet table, skipping finished
    ones, and return ``(result_name, rows)`` for all of them.

    ``results`` holds ``(name, build)`` or ``(name, build, after)`` entries,
    where ``after`` names results that ``build`` reads back from their
    written tables (``read_finished``). Independent results are submitted as concurrent Spark
    jobs, up to ``parallelism`` at a time, so small results share the cluster
    instead of running one after another; by default the number of
    concurrent jobs follows the session's default parallelism, between 4 and
    16. Row counts come from the Parquet
    footers of the written tables. Empty results are written too, as a table
    with a schema and no rows. Results whose name starts with ``_`` only serve
    others and are not listed.
    """
    entries = [(r[0], r[1], tuple(r[2]) if len(r) > 2 else ()) for r in results]
    counts: dict[str, int] = {}

    def finish(name: str, build) -> int:
        # Each result is its own scheduler pool: under spark.scheduler.mode=FAIR
        # concurrent results share executors instead of queueing behind one.
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"orderlens-{name}")
        try:
            return write_once(spark, f"{out_dir}/{name}", build).count()
        finally:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", None)

    if parallelism is None:
        parallelism = min(16, max(4, spark.sparkContext.defaultParallelism))
    pending = list(entries)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        while pending:
            ready = [e for e in pending if all(d in counts for d in e[2])]
            if not ready:
                raise ValueError(f"unresolvable result dependencies: {[e[0] for e in pending]}")
            futures = {e[0]: pool.submit(finish, e[0], e[1]) for e in ready}
            for name, future in futures.items():
                counts[name] = future.result()
            pending = [e for e in pending if e[0] not in counts]
    return spark.createDataFrame([(name, counts[name]) for name, _, _ in entries if name[0] != "_"], "result_name string, rows bigint")
