"""Column helpers the corpus operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus table of a folder of tables."""
    return spark.read.parquet(f"{root}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    marks = F.regexp_replace(F.btrim(text, F.lit(SPACES)), f"{SPACE_CLASS}*+{WORD_CLASS}++", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), 0)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_stored_order(df: DataFrame, name: str) -> DataFrame:
    """The rows of stored Parquet files with ``name``, their number from 0 in the order in which they were written.

    Files are numbered as they were written, and rows within their file, so only one count per file is gathered.
    """
    file, row = fresh(df, "file"), fresh(df, "row")
    stored = df.select("*", F.col("_metadata.file_name").alias(file), F.col("_metadata.row_index").alias(row))
    part = F.regexp_extract(F.col(file), r"part-(\d+)", 1).cast("long")
    before = Window.orderBy(part, file).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    starts = stored.groupBy(file).agg(F.count("*").alias("rows")).select(F.col(file), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return stored.join(F.broadcast(starts), file).withColumn(name, F.col("start") + F.col(row)).select(*[F.col(c) for c in df.columns], name)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder that the driver and every executor can read and write.

    It lies below the cluster's ``spark.checkpoint.dir``, or below the
    warehouse folder where a session has none.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, so lost executors cost no recomputation."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, and let Spark delete the shuffle files of that job as soon as it ends."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, None)
    conf.set(key, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(key) if before is None else conf.set(key, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to a new shared folder: smaller than a checkpoint, and of known size to the planner."""
    path = shared_folder(df.sparkSession, purpose)
    write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` for results that only this block reads: the folders it made are deleted at the end."""
    made = []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        made.append(shared_folder(spark, purpose))
        write_once(df, made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield keep
    finally:
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
