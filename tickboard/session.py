"""Where jobs keep the tables they write.

Jobs that write (ingest cycles, stream checkpoints, snapshots) keep their files
under the shared folder that the cluster names in ``spark.checkpoint.dir``. It is
read from the session. Only a ``local[...]`` session without the setting, where
the one machine is the whole cluster, gets a scratch folder of its own; a
cluster session without it is an error, since executors could not share a
machine-local folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs' plans are made for on a large cluster. Adaptive execution
# sizes shuffle partitions from measured map output, splits skewed join
# partitions (a pair or a landed file holding a large share of rows) and turns
# joins against small per-pair or per-file results into broadcasts only after
# measuring them against the broadcast threshold.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.filterPushdown": "true",
}


def with_cluster_settings(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """``builder`` with :data:`CLUSTER_SETTINGS`, then ``overrides``, applied."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickboard-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tickboard/{purpose}-{uuid.uuid4().hex[:12]}"
