"""Session and shared-storage helpers.

Jobs that write intermediate or published tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  The setting is read from
the session; only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "geopulse",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs expect.

    Adaptive query execution coalesces shuffle partitions and splits skewed
    join partitions at run time; the session time zone is UTC so that dates
    derived from timestamps do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    A local session without the setting gets a new temporary folder; on a
    cluster the setting is required, because a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="geopulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    base = shared_dir(spark)
    path = f"{base}/geopulse-runs/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers (like ``--py-files``).

    Nothing happens when the package is installed where workers already find
    it; otherwise it is zipped once per application and added with
    ``addPyFile``.
    """
    import importlib.util
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = Path(__file__).resolve().parent
    if "site-packages" in pkg_dir.parts or "dist-packages" in pkg_dir.parts:
        _SHIPPED.add(key)
        return
    spec_ok = importlib.util.find_spec("geopulse") is not None
    if not spec_ok:
        raise RuntimeError("geopulse package not importable")
    shared = shared_dir(spark)
    if "://" in shared and not shared.startswith("file:"):
        # addPyFile reads the zip on the driver and serves it to the executors itself,
        # so the archive of code only needs to exist on the driver's disk.
        target_dir = tempfile.mkdtemp(prefix="geopulse-py-")
    else:
        target_dir = run_dir(spark, "py-files").replace("file:", "", 1)
    zpath = os.path.join(target_dir, "geopulse.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in pkg_dir.rglob("*.py"):
            zf.write(f, f.relative_to(pkg_dir.parent).as_posix())
    sc.addPyFile(zpath)
    _SHIPPED.add(key)
