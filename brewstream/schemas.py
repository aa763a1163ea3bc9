"""Column lists, schemas and the fixed vocabulary of the catalogue and its topics."""

from pyspark.sql import types as T

# Catalogue table columns in CSV position order (positions 0-14), after the key.
CATALOG_FIELDS = [
    "product_name", "size", "milk", "whip", "serv_size_m_l", "calories",
    "total_fat_g", "saturated_fat_g", "trans_fat_g", "cholesterol_mg", "sodium_mg",
    "total_carbs_g", "fiber_g", "sugar_g", "caffeine_mg",
]
TEXT_FIELDS = ["product_name", "size"]
INT_FIELDS = ["milk", "whip", "serv_size_m_l", "calories", "cholesterol_mg", "sodium_mg", "caffeine_mg"]
DECIMAL_FIELDS = ["total_fat_g", "saturated_fat_g", "trans_fat_g", "total_carbs_g", "fiber_g", "sugar_g"]

# Fields of a drink record and of a nutrition record, in published order.
DRINK_FIELDS = ["product_name", "size", "milk", "whip", "serv_size_m_l", "calories"]
NUTRITION_FIELDS = [
    "product_name", "total_fat_g", "saturated_fat_g", "trans_fat_g", "cholesterol_mg",
    "sodium_mg", "total_carbs_g", "fiber_g", "sugar_g", "caffeine_mg",
]
NUTRITION_INT_FIELDS = ["cholesterol_mg", "sodium_mg", "caffeine_mg"]
NUTRITION_DOUBLE_FIELDS = ["total_fat_g", "saturated_fat_g", "trans_fat_g", "total_carbs_g", "fiber_g", "sugar_g"]


def _spark_type(name):
    if name == "id":
        return T.LongType()
    if name in TEXT_FIELDS:
        return T.StringType()
    if name in INT_FIELDS:
        return T.IntegerType()
    return T.DoubleType()


CATALOG_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + [T.StructField(c, _spark_type(c), True) for c in CATALOG_FIELDS]
)

# The record envelope every topic dump and file-backed topic carries.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic_name", T.StringType(), True),
    T.StructField("topic_part", T.IntegerType(), True),
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("msg_ts", T.TimestampType(), True),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("msg_value", T.StringType(), True),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
RECORD_ID = ["topic_part", "msg_offset"]

# Records that a stream job has routed or quarantined; the reason is null for routed ones.
SORTED_RECORD_SCHEMA = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("reason", T.StringType(), True)])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

# Topic names used by the catalogue flows.
CATALOG_TOPIC = "coffee_products"
NO_MILK_TOPIC = "no_milk_drinks"
COCONUT_MILK_TOPIC = "coconut_milk_drinks"
OTHER_MILK_TOPIC = "other_milk_drinks"
ROUTE_TOPICS = [NO_MILK_TOPIC, COCONUT_MILK_TOPIC, OTHER_MILK_TOPIC]
HIGH_CALORIE_COUNT_TOPIC = "high_calorie_count"
NO_MILK_SUM_TOPIC = "no_milk_calories_sum"
TOTAL_KEY = "total"
DRINKS_TOPIC = "drinks-info"
NUTRITION_TOPIC = "nutrition-info"
HIGH_CALORIE_TOPIC = "high-calorie-drinks"
LOW_CALORIE_TOPIC = "low-calorie-drinks"
SPLIT_TOPICS = [HIGH_CALORIE_TOPIC, LOW_CALORIE_TOPIC]
JOINED_PAIRS_TOPIC = "joined-drinks-pairs"
COMPLETE_INFO_TOPIC = "complete-drinks-info"

# Milk codes with their own category; every other code, null included, is "other".
NO_MILK_CODE = 0
COCONUT_MILK_CODE = 5

# Ukrainian category labels of the catalogue's milk report: none, coconut, other.
MILK_LABEL_NONE = "Без молока"
MILK_LABEL_COCONUT = "Кокосове молоко"
MILK_LABEL_OTHER = "Інші типи молока"

# Branch names of the three-way milk split.
BRANCH_NONE = "no-milk"
BRANCH_COCONUT = "coconut-milk"
BRANCH_OTHER = "other-milk"

# Thresholds: routing keeps calories strictly above, the split sends at-or-above to high.
ROUTE_CALORIE_THRESHOLD = 200
SPLIT_CALORIE_THRESHOLD = 200

# The join bound: drink and nutrition times at most this far apart, either way.
JOIN_WINDOW_MS = 5 * 60 * 1000

# Console line formats of the record readers.
ROUTE_FEED_PREFIX = ("Тема: ", ", Ключ: ", ", Значення: ")  # topic, key, value (Ukrainian)
RECORD_FEED_PREFIX = ("Topic: ", ", Key: ", ", Value: ")
# Labels of the running-total reader, one per total topic (Ukrainian).
TOTAL_FEED_LABELS = {
    HIGH_CALORIE_COUNT_TOPIC: "Напоїв понад 200 ккал: ",
    NO_MILK_SUM_TOPIC: "Сума ккал без молока: ",
}
