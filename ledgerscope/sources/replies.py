"""JSON replies of the disclosure API: a status, a message and a list of items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.columns import whole_json
from ledgerscope.workspace import spread_for_parsing


def read_replies(replies: DataFrame, items: str) -> DataFrame:
    """``replies`` with what their ``body`` says: ``_valid`` for JSON, ``_status``, ``_message`` and ``_items``, of the type ``items``."""

    def fields(v: Column) -> Column:
        return F.struct(
            v.isNotNull().alias("_valid"), F.try_variant_get(v, "$.status", "string").alias("_status"),
            F.try_variant_get(v, "$.message", "string").alias("_message"), F.try_variant_get(v, "$.list", items).alias("_items"),
        )

    body = whole_json(F.col("body"), f"status:string,message:string,list:{items}")
    # Exploded, a body is parsed once. As a plain column it would be parsed again for every use of each field.
    reply = F.explode(F.array(F.transform(F.array(body), fields)[0])).alias("_reply")
    return spread_for_parsing(replies).select("*", reply).select(*replies.columns, "_reply.*")
