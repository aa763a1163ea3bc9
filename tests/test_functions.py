"""Column functions on small rows built here, odd cases included."""

from pyspark.sql import functions as F

from brewstream.functions import csv_fields as C
from brewstream.functions import json_values as J
from brewstream.operators import joins


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_integer_reading_of_json_fields(spark):
    cases = {
        '{"calories":"200"}': 200, '{"calories":200.9}': 200, '{"calories":-200.9}': -200,
        '{"calories":"+5"}': 5, '{"calories":" 210"}': None, '{"calories":"210.9"}': None,
        '{"calories":true}': None, '{"calories":null}': None, '{}': None, '{"calories":3000000000}': None,
        '{"calories":1e3}': 1000, '{"calories":{"a":1}}': None, '{"Calories":1}': None,
    }
    df = _one_col(spark, list(cases)).select("v", J.int_field(J.parse_json_value(F.col("v")), "calories").alias("c"))
    got = {r.v: r.c for r in df.collect()}
    assert got == cases


def test_object_detection(spark):
    cases = {'{"a":1}': True, "[]": False, "null": False, "": False, "n/a": False, '{"a":1} x': False,
             '{"product_name":"a "b" c"}': False, '{"a":': False, "{}": True, '  {"a":1}\n': True}
    df = _one_col(spark, list(cases) + [None])
    df = df.select("v", J.is_json_object(F.col("v"), J.parse_json_value(F.col("v"))).alias("o"))
    got = {r.v: r.o for r in df.collect()}
    assert got.pop(None) is False
    assert got == cases


def test_string_and_double_fields(spark):
    df = _one_col(spark, ['{"product_name":"x","f":1.5}', '{"product_name":5,"f":"1.5"}', '{"f":2}'])
    p = J.parse_json_value(F.col("v"))
    got = [(r.n, r.f) for r in df.select(J.string_field(p, "product_name").alias("n"),
                                         J.double_field(p, "f").alias("f")).collect()]
    assert got == [("x", 1.5), (None, None), (None, 2.0)]


def test_csv_split(spark):
    cases = {
        'a,b,c': ["a", "b", "c"],
        '"a ""q"", b",x': ['a "q", b', "x"],
        '': [""],
        'a,,': ["a", "", ""],
        ' "a" ,b': [' "a" ', "b"],
        '"x"y,z': ['"x"y', "z"],
        '"Ünï, cödé",1': ["Ünï, cödé", "1"],
    }
    df = _one_col(spark, list(cases), "line").select("line", C.split_fields(F.col("line")).alias("f"))
    assert {r.line: list(r.f) for r in df.collect()} == cases


def test_field_validity(spark):
    ints = {"200": True, "-5": True, "+5": True, " 200": False, "1.5": False, "": False, "n/a": False,
            "2147483648": False, "007": True}
    decs = {"1.5": True, " 2.0 ": True, "1e3": True, ".5": True, "1.": True, "": False, "abc": False, "1.5d": False}
    df = _one_col(spark, sorted(set(ints) | set(decs)), "t")
    df = df.select("t", C.is_integer_text(F.col("t")).alias("i"), C.is_decimal_text(F.col("t")).alias("d"))
    got = {r.t: (r.i, r.d) for r in df.collect()}
    assert {t: got[t][0] for t in ints} == ints
    assert {t: got[t][1] for t in decs} == decs


def test_json_number_text(spark):
    cases = {"200": "200", " 200": "200", "1.5": "1.5", "+5": "5.0", ".5": "0.5", "n/a": None, "": None,
             "007": "7.0"}
    df = _one_col(spark, list(cases), "t").select("t", C.json_number_text(F.col("t")).alias("j"))
    assert {r.t: r.j for r in df.collect()} == cases


def test_merge_gives_nutrition_precedence(spark):
    import json
    df = spark.createDataFrame([('{"product_name":"a","x":1}', '{"product_name":"z","x":2,"y":3,"n":null}')],
                               "d string, n string")
    out = df.select(joins.merged_value(F.col("d"), F.col("n"), F.lit("a_1")).alias("m")).first().m
    assert json.loads(out) == {"product_name": "a", "x": 2, "join_id": "a_1", "y": 3, "n": None}
    assert list(json.loads(out)) == ["product_name", "x", "join_id", "y", "n"]


def test_join_id_millis_reads_last_token(spark):
    df = _one_col(spark, ["a_1772332985503", "x_y_7", "plain", "x_"])
    got = {r.v: r.m for r in df.select("v", joins.join_id_millis(F.col("v")).alias("m")).collect()}
    assert got == {"a_1772332985503": 1772332985503, "x_y_7": 7, "plain": None, "x_": None}
