"""The company master as published: an XML file of ``list`` elements, read with Spark's XML source.

A declared all-text schema keeps codes as text: inference would read
"00126380" as a number and drop the leading zeros that make it a company code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MASTER_FIELDS = ["corp_code", "corp_name", "stock_code", "modify_date"]
_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in MASTER_FIELDS])


def read_company_master(spark: SparkSession, path: str, row_tag: str = "list") -> DataFrame:
    """One row per ``row_tag`` element: corp_code, corp_name, stock_code, modify_date as text.

    Values are kept as written, surrounding spaces included (an empty element
    reads as NULL); ``induty_code``
    is not part of the published master and comes back NULL, to be filled from
    profile replies.
    """
    df = (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", False)
        .schema(_SCHEMA)
        .load(path)
    )
    return df.select(*MASTER_FIELDS, F.lit(None).cast("string").alias("induty_code"))
