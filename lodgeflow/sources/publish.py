"""Publishing tables by layer, for readers outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgeflow.session import shuffles_removed

#: Compression of stored tables.
CODEC = "zstd"


def _write(df: DataFrame, path: str) -> None:
    with shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").option("compression", CODEC).parquet(path)


def write_table(df: DataFrame, root: str, name: str, layer: str | None = None) -> DataFrame:
    """Create or replace a table in the folder of its layer under ``root``, and return it as stored.

    The folder is the trimmed name of the layer without a prefix; tables without a layer go to ``default``.  Column
    names are stored in lower case.
    """
    path = f"{root.rstrip('/')}/{(layer or 'default').strip()}/{name}"
    named = df.toDF(*[c.lower() for c in df.columns])
    _write(named, path)
    return df.sparkSession.read.schema(named.schema).parquet(path)


def stored_once(df: DataFrame, path: str) -> DataFrame:
    """Write a table unless an earlier run wrote it whole, and return it as stored.

    A write that was stopped left no success mark, so it is repeated from the start.
    """
    context = df.sparkSession.sparkContext
    mark = context._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not mark.getFileSystem(context._jsc.hadoopConfiguration()).exists(mark):
        _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
