"""Repair of record values that broke because a product name was written into them without escapes.

Such a value is sound JSON but for the name, which stands between two fixed texts: the start of
the object and the field that follows.  The name is cut out, written again as a JSON string, and
the repair counts only if the whole value then is a JSON object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstream.functions import json_values as J
from brewstream.functions.encode import json_text
from brewstream.functions.evaluation import evaluate_once
from brewstream.operators.records import with_parsed

NAME_START = '{"product_name":"'


def repaired_names(records: DataFrame, next_field: str) -> DataFrame:
    """The records whose broken value is mended, with the name found in it and the new value.

    ``next_field`` is the field that the producer writes after the name.  Readable values, nulls
    and values laid out in any other way give no row, so a second repair finds nothing to do.
    """
    broken = with_parsed(records.where(F.startswith("msg_value", F.lit(NAME_START)))).where("not is_object").drop("_json", "is_object")
    begin, stop = len(NAME_START) + 1, F.locate(f'","{next_field}":', F.col("msg_value"), len(NAME_START) + 1)
    named = broken.where(stop > 0).withColumn("product_name", F.col("msg_value").substr(F.lit(begin), stop - begin))
    value = F.concat(F.lit(NAME_START[:-1]), json_text(F.col("product_name")), F.col("msg_value").substr(stop + 1, F.length("msg_value")))
    mended = evaluate_once(named, {"_mended": value})
    return (mended.where(J.is_json_object(F.col("_mended"), J.parse_json_value(F.col("_mended"))))
            .withColumn("msg_value", F.col("_mended")).drop("_mended"))
