"""Computing an intermediate once when several branches of a plan read it.

Spark reuses an exchange only when two branches are identical, and column
pruning usually makes them differ, so a DataFrame used twice is computed
twice — for a table derived from all reads, that is a second pass over the
reads. `materialize` writes such an intermediate as Parquet below the
session's `spark.checkpoint.dir` (shared storage on a cluster) and returns
the written table. That cuts its lineage, so a lost executor does not replay
what came before; later reads take only the columns they need; and Spark
knows the table's true size when it selects joins. Jobs of many rounds
`discard` the tables they are done with. The rest of the folder is scratch
space: its tables can go once the session that wrote them has ended.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from molecula.session import work_dir

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame) -> DataFrame:
    """`df` as a table of its own. Raises if `spark.checkpoint.dir` is not set."""
    spark = df.sparkSession
    path = work_dir(spark, "intermediate", uuid.uuid4().hex)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that `materialize` returned in this process, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
