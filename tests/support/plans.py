"""Helpers for inspecting Spark query plans."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")``. After ``df.collect()``, this is the final adaptive plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_plan_paths(df: DataFrame) -> list[list[JavaObject]]:
    """Run a query and return the path from each node of the executed plan to the root."""

    def walk(path: list[JavaObject]) -> list[list[JavaObject]]:
        node = path[0]
        if node.nodeName() == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif node.nodeName().endswith("QueryStage"):
            children = [node.plan()]
        else:
            children = [
                node.children().apply(index) for index in range(node.children().size())
            ]
        return [
            path,
            *(
                descendant_path
                for child in children
                for descendant_path in walk([child, *path])
            ),
        ]

    df.collect()
    return walk([df._jdf.queryExecution().executedPlan()])


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Run a query and return the total data size of its shuffles in bytes."""
    shuffles = (
        node for node, *_ in collect_plan_paths(df) if node.nodeName() == "Exchange"
    )
    return sum(node.metrics().apply("dataSize").value() for node in shuffles)
