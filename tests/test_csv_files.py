"""CSV files with line breaks in cells, read by many tasks, and the job that labels such a file."""

import csv
import random

import pytest
from supportlens.sources.csv_files import read_csv
from supportlens.sources.tickets import read_product_csv

# Made-up cells with the characters a CSV export has to survive.
CELLS = ["a", 'say "hi", then\nleave', "  padded ", "a\r\nb", "é ✅ 中文", "", "\n\n", '"', ",", "x" * 300, "one\ntwo\nthree\n", "\\", 'a\\"b\nc']


def write(path, header, rows, end="\n", encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=end).writerows([header, *rows])
    return str(path)


@pytest.mark.parametrize("end,encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
@pytest.mark.parametrize("part", ["1k", "5k", "128m"])
def test_rows_are_the_same_however_the_file_is_split(spark, tmp_path, end, encoding, part):
    rng = random.Random(1)
    rows = [[str(i), *[rng.choice(CELLS) for _ in range(3)]] for i in range(300)]
    path = write(tmp_path / "export.csv", ["id", "two words", "a,b", '"q"\nz'], rows, end, encoding)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        table = read_csv(spark, path)
        got = [tuple(cell or "" for cell in r[:4]) for r in table.orderBy("_place").collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert table.columns == ["id", "two words", "a,b", '"q"\nz', "_place"]
    assert got == [tuple(r) for r in rows]


def test_several_files_and_no_rows(spark, tmp_path):
    folder = tmp_path / "many"
    folder.mkdir()
    for name, rows in (("b", [["3", "x\ny"]]), ("a", [["1", ""], ["2", "z"]]), ("c", [])):
        write(folder / f"{name}.csv", ["id", "text"], rows)
    assert [tuple(r[:2]) for r in read_csv(spark, str(folder)).orderBy("_place").collect()] == [("1", None), ("2", "z"), ("3", "x\ny")]
    empty = tmp_path / "empty.csv"
    empty.write_text("")
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(empty))


def test_product_columns_are_configurable(spark, tmp_path):
    path = write(tmp_path / "products.csv", ["Artikel", "x"], [["Router", "1"], ["Hub", "2"], ["Router", "3"]])
    rows = read_product_csv(spark, path, name="Artikel").orderBy("pos").collect()
    assert [(r["product_name"], r["category"]) for r in rows] == [("Router", None), ("Hub", None), ("Router", None)]
    with pytest.raises(ValueError, match="product_name"):
        read_product_csv(spark, path)
