"""Measure how many rows a query reads in its file scans."""

from pyspark.sql import DataFrame

WITHOUT_ADAPTIVE_EXECUTION = {"spark.sql.adaptive.enabled": "false"}


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows from Parquet scans that read ``column``. AQE must be off."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        and column in list(scan.schema().fieldNames())
    )
