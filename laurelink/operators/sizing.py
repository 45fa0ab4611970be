"""Size and parallelism helpers that use optimizer statistics without executing the query."""

from pyspark.sql import DataFrame, SparkSession


def _get_optimized_plan(table: DataFrame):
    return table._jdf.queryExecution().optimizedPlan()


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def estimate_size_bytes(table: DataFrame) -> int:
    return int(str(_get_optimized_plan(table).stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(table)
        <= _get_sql_conf(table.sparkSession).autoBroadcastJoinThreshold()
    )


def is_materialized(table: DataFrame) -> bool:
    """Return whether the plan is a plain scan, optionally followed by one filter or repartition."""
    plan = _get_optimized_plan(table)
    if plan.nodeName().startswith(("Filter", "Repartition")):
        plan = plan.child()
    return plan.children().isEmpty()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return _get_sql_conf(spark).numShufflePartitions()


def has_full_scan_parallelism(table: DataFrame) -> bool:
    """Return whether the table is materialized, too large to broadcast, and has at least one input file per core."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        is_materialized(table)
        and not fits_broadcast(table)
        and len(table.inputFiles()) >= num_cores
    )


def ensure_min_parallelism(table: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a table across all cores if it is too small to be read as that many partitions.

    Useful before text processing, which costs far more per row than the shuffle does.
    """
    spark = table.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(table)
        < num_cores * _get_sql_conf(spark).filesMaxPartitionBytes()
    ):
        return table.repartition(num_cores, *partition_cols)
    return table
