"""Session-level helpers: the shared work folder and a session for local runs."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
PACKED_LIBRARY = "salesmart-library.zip"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh folder is
    made and set as the checkpoint folder; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="salesmart-")
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint root and read back.

    Later plans start from the files, so a lost executor never has to repeat the work
    behind them, and Spark knows the table's real size when it picks a join.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_library(spark: SparkSession) -> None:
    """Sends this package to the executors, once per application, so that their Python workers can import it.

    Call it before making functions that run there. An installed copy or a path that only
    the driver has is then enough.
    """
    sc = spark.sparkContext
    if any(path.endswith(f"/{PACKED_LIBRARY}") for path in sc.listFiles):
        return
    package = Path(__file__).resolve().parent
    packed = Path(tempfile.mkdtemp(prefix="salesmart-")).resolve() / PACKED_LIBRARY
    with zipfile.ZipFile(packed, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.write(module, module.relative_to(package.parent))
    sc.addPyFile(str(packed))


def local_session(
    app: str = "salesmart",
    cores: str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, adaptive execution, no UI)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
