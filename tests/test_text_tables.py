"""Person lines, the student table and LIBSVM lines."""

import pytest

from glimmer.plans import text_tables
from glimmer.sources.libsvm import parse_labelled


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")


def test_people_in_age_range(spark, work):
    df = lines(spark, ["1 a 28", "2 b 39", "3 c 30", "4 d 29", "5 e x", "6 ß 28.5",
                       "7 f 29\r", "8  g 29", "9 h", "", "4 d 29", "10 i 29 extra"])
    got = text_tables.people_in_age_range(df, work).orderBy("line_id").collect()
    assert [(r.line_id, r.id, r.name) for r in got] == [
        (3, "4", "D"), (5, "6", "SS"), (6, "7", "F"), (10, "4", "D"), (11, "10", "I")]
    assert spark.table(text_tables.PEOPLE_VIEW).count() == 10
    dropped = spark.read.parquet(f"{work}/dropped_lines").count()
    assert dropped == 2


def test_student_lines(spark):
    df = lines(spark, ["1\tanna", "2 bob", "x\tcy", "99999999999\tdan", "-4\t", "5\tev\textra",
                       "", "6\tfay "])
    got = [(r.key, r.value) for r in text_tables.parse_students(df).collect()]
    assert got == [(1, "anna"), (None, None), (None, "cy"), (None, "dan"), (-4, ""), (5, "ev"),
                   (None, None), (6, "fay ")]


LIBSVM = [
    "1 1:0.5 2:1.5 3:-2 4:1e-3",
    "2.0 1:1 3:2",
    "  0 2:0.25  ",
    "",
    "# a comment",
    "? 1:1",
    "1 1:nan",
    "1 3:1 2:1",
    "3 1:1",
    "1 1:1 1:2",
]


def test_libsvm_validity(spark):
    valid, invalid = parse_labelled(lines(spark, LIBSVM))
    got = {r.line_id: (r.label, r.features.toArray().tolist()) for r in valid.collect()}
    assert got == {0: (1.0, [0.5, 1.5, -2.0, 0.001]), 1: (2.0, [1.0, 0.0, 2.0, 0.0]),
                   2: (0.0, [0.0, 0.25, 0.0, 0.0])}
    assert sorted(r.line_id for r in invalid.collect()) == [3, 4, 5, 6, 7, 8, 9]


def test_student_table_appends_and_is_listed(spark):
    df = lines(spark, ["1\tanna", "", "1\tanna"])
    first = text_tables.load_student_table(df).collect()
    assert sorted(first, key=repr) == sorted([(1, "anna"), (None, None), (1, "anna")], key=repr)
    assert len(text_tables.load_student_table(df).collect()) == 6
    listed = [(r.namespace, r.tableName, r.isTemporary)
              for r in text_tables.warehouse_tables(spark).collect()]
    assert ("default", "stu1", False) in listed
    assert all(not t for _, _, t in listed)
