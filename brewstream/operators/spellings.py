"""Record keys that differ only in spelling."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_spelling(key: str) -> str:
    """A key in composed form and lower case, with single spaces between its words and none around them."""
    return _WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", key).lower()).strip(" ")


@F.pandas_udf(StringType())
def _plain(keys: pd.Series) -> pd.Series:
    return keys.map(plain_spelling)


def key_spellings(records: DataFrame, count_columns: dict[str, str]) -> DataFrame:
    """Every key of a product that is spelled in several ways, with the product's most frequent spelling.

    ``count_columns`` names the column that counts a key's records in each topic.  Records are counted
    by key first, so Python sees each key once.  Of equally frequent spellings the first in
    code-point order is the main one.
    """
    ids = records.where("msg_key is not null").select("topic_name", "topic_part", "msg_offset", "msg_key").distinct()
    counts = ids.groupBy("msg_key").agg(*[F.count_if(F.col("topic_name") == topic).alias(c) for topic, c in count_columns.items()],
                                        F.count("*").alias("uses"))
    product = Window.partitionBy("product")
    by_use = product.orderBy(F.desc("uses"), "msg_key")
    return (counts.withColumn("product", _plain("msg_key"))
            .withColumn("spellings", F.count("*").over(product)).withColumn("main_key", F.first("msg_key").over(by_use))
            .where("spellings > 1").select("msg_key", "main_key", *count_columns.values()))
