"""Where jobs keep checkpoints, stream state and written tables.

On a cluster that folder must be shared by every executor, so it comes from
the session's ``spark.checkpoint.dir``. Only a local-mode session without that
setting (tests, a laptop) gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local mode if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cubewright-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for one job's outputs inside the shared folder.

    With ``fresh`` every call gets its own sub-folder, so a DataFrame read
    back from one run is never replaced under a caller by the next run (and a
    stream starts from an empty checkpoint); otherwise reruns reuse the folder
    and replace its contents.
    """
    base = f"{shared_dir(spark)}/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def names_in(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds, on any file system Spark reads; nothing if it is not there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [found.getPath().getName() for found in files.listStatus(folder)] if files.exists(folder) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's text, from any file system Spark reads."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Make a small new file that readers see whole or not at all; one that exists is an error."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = file.getFileSystem(spark._jsc.hadoopConfiguration())
    draft = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.draft")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if files.exists(file) or not files.rename(draft, file):
        raise FileExistsError(f"{path} was written by someone else")


def ship_python_code() -> None:
    """Pickle this package's functions and classes by value.

    Python-side steps (Pandas UDFs, stateful stream functions, Python data
    sources) then run on executors that do not have the package installed.
    """
    import cubewright
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(cubewright)
