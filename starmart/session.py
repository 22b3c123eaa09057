"""Session helpers: where jobs keep their intermediate and warehouse data.

Jobs that write tables or cut lineage use the shared folder the cluster names
in ``spark.checkpoint.dir``. The library never invents a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should carry for these jobs: adaptive execution
# re-plans joins by measured size, coalesces small shuffle partitions and splits
# skewed join partitions (the placeholder animal id holds a tenth of all lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir``. Where the session has none, a folder
    under the session's table warehouse (``spark.sql.warehouse.dir``, the
    location the deployment gives managed tables) is set as the checkpoint
    directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_starmart_checkpoints")
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Partitions and their row order are kept, and a lost executor's work is
    read back from the checkpoint instead of being recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder; readers fetch only the columns they need."""
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path`` and the path itself, as the cluster's own objects."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()), found


def run_concurrently(tasks: dict) -> dict:
    """Run independent Spark actions (name -> callable) as concurrent jobs.

    Independent writes or aggregations then share the cluster instead of
    queueing behind each other. Returns name -> result; re-raises the first
    failure after all tasks finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
