"""Read and write CSV report exports for use in spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadflume.sources.files import Location
from leadflume.sources.scratch import create_temp_dir

OPTIONS = {"header": True, "escape": '"', "dateFormat": "yyyy-MM-dd"}


def write_csv_file(report_df: DataFrame, path: str, order_by: str) -> None:
    """Write a report as a single sorted CSV file with a header, overwriting any existing file at `path`.

    A single task writes the file, so this is intended for aggregated reports; upstream stages still run in parallel.
    """
    spark = report_df.sparkSession
    staging_dir = f"{create_temp_dir(spark, 'csv')}/report"
    report_df.repartition(1).sortWithinPartitions(order_by).write.options(
        **OPTIONS
    ).csv(staging_dir)
    (part_file,) = (
        name
        for name in Location(spark, staging_dir).names()
        if name.startswith("part-")
    )
    Location(spark, f"{staging_dir}/{part_file}").copy_to(Location(spark, path))


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV file with an explicit schema, failing on a mismatched header or malformed field."""
    return spark.read.options(**OPTIONS).csv(
        path, schema, enforceSchema=False, mode="FAILFAST", multiLine=True
    )
