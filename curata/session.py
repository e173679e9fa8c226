"""Session-level helpers: shared storage for checkpoints and written outputs."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Checkpoints, persisted intermediates and exported files go below it, so that a lost
    executor never takes a materialised result with it. The setting is read from the
    session. Only a local-mode session without it (a test or a laptop, where one machine is
    the whole cluster) gets a fresh scratch folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: set it to a folder shared by all executors"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="curata-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def prepare(spark: SparkSession) -> None:
    """Once per session: settle the shared folder and ship the package to the workers."""
    sc = spark.sparkContext
    if getattr(sc, "_curata_ready", False):
        return
    shared_root(spark)
    ship_package(spark)
    sc._curata_ready = True


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of the job ``name``."""
    return f"{shared_root(spark)}/curata/{name}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Location of the Parquet table ``name`` in the input folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes its columns and pushes filters into the scan."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt over at least as many partitions as the cluster has cores.

    A table of whole pages can be a handful of small files, which a scan reads in a few
    tasks; parsing pages is CPU work, so its rows are dealt out first.
    """
    spark = df.sparkSession
    target = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(target, *keys)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within, Spark removes the shuffle files of a write as soon as it has ended.

    By default they stay until the driver happens to collect its garbage, so that a job of many
    steps holds the files of all of them. Rows are then to be read from what was written.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, survives executor loss)."""
    with shuffles_freed(df.sparkSession):
        # a frame follows the setting that held when it was made
        return df.select("*").checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    A join with the result shuffles both of its sides directly, whatever ``df`` was computed
    by, so adaptive execution can split a key that many rows share.
    """
    path = run_dir(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def package_files() -> dict[str, bytes]:
    """This package's source files by path, whether it lies in a folder or in an archive."""
    from importlib.resources import files

    found, folders = {}, [("curata", files("curata"))]
    while folders:
        name, folder = folders.pop()
        for entry in folder.iterdir():
            if entry.is_dir():
                folders.append((f"{name}/{entry.name}", entry))
            elif entry.name.endswith((".py", ".sql")):
                found[f"{name}/{entry.name}"] = entry.read_bytes()
    return dict(sorted(found.items()))


def ship_package(spark: SparkSession) -> None:
    """Make ``curata`` importable on the executors' Python workers.

    The package is zipped once per session into the shared folder and added with
    ``addPyFile``, so jobs work whatever directory the application starts from. A package
    that was itself submitted as an archive (``--py-files``) is on the executors already.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_curata_shipped", False) or not os.path.isfile(os.path.abspath(__file__)):
        return
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, content in package_files().items():
            zf.writestr(zipfile.ZipInfo(name), content)
    data = buf.getvalue()
    digest = hashlib.sha256(data).hexdigest()[:16]
    target = f"{shared_root(spark)}/curata/package/curata-{digest}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target)
    sc._curata_shipped = True


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the path, size and modification time of every input file, from the file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def code_fingerprint() -> str:
    """Hash of this package's source files, so that stored results of resumable jobs are
    only resumed by the same code that wrote them."""
    h = hashlib.sha256()
    for name, content in package_files().items():
        h.update(name.encode())
        h.update(content)
    return h.hexdigest()[:12]
