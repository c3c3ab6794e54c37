"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kronefolio.operators.sizing import fits_broadcast
from kronefolio.sinks.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends, or else until this application does.
    """
    folder = TemporaryFolder(spark, _shared_root(spark), f"kronefolio-{label}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in a long-running job."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates its lineage, lets downstream steps reuse the result, and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_unless_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` unless Spark already estimates that it is small enough to broadcast.

    Spark assumes that a filter or aggregate of a large table is also large. Knowing the actual size can enable a
    broadcast join and avoid shuffling the other side.
    """
    return df if fits_broadcast(df) else materialize(df, label)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
