"""Helpers for storing intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onblocks import folders
from onblocks.errors import JobError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where every task can access the local filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by the driver and all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise JobError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="onblocks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the shared folder for output that is needed only until the application ends."""
    return f"{folders.create_temp_dir(spark, get_shared_folder(spark))}/output"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    spark = df.sparkSession
    get_shared_folder(spark)
    checkpointed_df = df.checkpoint()
    # A checkpoint inherits the planner's size estimate, which every join multiplies. In a loop, the estimate's digit
    # count would grow exponentially until planning stalls, so discard it once it is too large to be meaningful.
    query_execution = checkpointed_df._jdf.queryExecution()
    if query_execution.logical().stats().sizeInBytes() < 2**63:
        return checkpointed_df
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), checkpointed_df._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, such as model coefficients, with a size known to the planner."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
