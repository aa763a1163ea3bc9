"""CSV files with quoted line breaks, cut into blocks of any size, against Python's own reader of whole files."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from brewstream import schemas as S
from brewstream.functions.csv_fields import split_fields
from brewstream.plans.loading import RunPaths, load_csv_folder
from brewstream.sources.catalog_table import read_catalog, replace_table
from brewstream.sources.csv_files import read_csv_records

NUMBERS = ["0", "1", "240", "+250", "1.5", " 2 ", "3", "4", "5", "6.", "7", ".8", "9"]


def _files(rng):
    """Made-up exports: some fields hold commas, quotes and line breaks, a few records are broken."""
    def field():
        text = "".join(rng.choices(["a", "é", ",", '"', "\n", " ", "\r", "x" * 30], k=rng.randrange(8)))
        return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"\n\r') or rng.random() < 0.3 else text
    files = {}
    for i in range(4):
        records = ["header, with \"quote"] + [",".join([field(), field(), *NUMBERS]) for _ in range([0, 30, 400, 3][i])]
        if i == 1:
            records[2:2] = ["", "too,short", ",".join(["n", "s", "x", *NUMBERS[1:]])]
        files[f"export {i}.csv"] = "\n".join(records) + "\n"
    files["open.csv"] = 'h\na,b\n"never closed,1\nc,d\n' + "e,f\n" * 200
    files["long.csv"] = 'h\n"' + "line\n" * 3000 + '",tall,' + ",".join(NUMBERS) + "\n"
    return files


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for name, text in _files(random.Random(7)).items():
        (folder / name).write_text(text, encoding="utf-8", newline="")
    return str(folder)


def _expected(folder):
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8", newline="\n") as file:
            text = file.read()
        yield name, text


@pytest.mark.parametrize("block", ["128m", "700b", "61b"])
def test_records_do_not_depend_on_blocks(spark, folder, block):
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        records = read_csv_records(spark, folder)
        got = {}
        for r in records.withColumn("fields", split_fields(F.col("record"))).collect():
            got.setdefault(r.file_name, {})[r.record_no] = r.fields
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for name, text in _expected(folder):
        if name == "open.csv":
            assert got[name] == {1: ["h"], 2: ["a", "b"], 3: None}
            continue
        rows = [row or [""] for row in csv.reader(_lines(text))]
        assert got[name] == dict(enumerate(rows, 1)), name


def _lines(text):
    return [line + "\n" for line in text.split("\n")[:-1]]


def test_a_folder_is_loaded_file_by_file(spark, folder, tmp_path):
    paths = RunPaths(str(tmp_path))
    replace_table(spark.createDataFrame([(1, "old", *[None] * 14)], S.CATALOG_SCHEMA), paths.catalog)
    got = {r.file_name: tuple(r)[1:] for r in load_csv_folder(spark, folder, paths).collect()}
    sizes = {name: len(list(csv.reader(_lines(text)))) - 1 for name, text in _expected(folder)}
    assert got.pop("open.csv") == (2, 2, 1, 0)
    bad = {"export 1.csv": 3}
    assert got == {name: (n, bad.get(name, 0), 2 if name in bad else None, 0 if name in bad else n) for name, n in sizes.items() if name != "open.csv"}
    table = read_catalog(spark, paths.catalog)
    assert table.count() == sum(r[3] for r in got.values())
    assert table.where(F.length("product_name") > 10_000).count() == 1
