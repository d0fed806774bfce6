"""The keyed split and held-out accuracy of the perceptron."""

import os

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import functions as F

from glimmer.plans import classification


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "line_id")
    a, _ = classification.keyed_split(df, "line_id")
    b, _ = classification.keyed_split(df.repartition(7), "line_id")
    ids_a = {r.line_id for r in a.collect()}
    assert ids_a == {r.line_id for r in b.collect()}
    assert abs(len(ids_a) / 5000 - 0.7) < 0.02


def test_held_out_accuracy(spark, work, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labeled_points.parquet"))
    summary, predictions = classification.train_and_evaluate(lines, work)
    row = summary.first()
    assert row.accuracy >= 0.9
    valid = spark.read.parquet(f"{work}/points").count()
    invalid = spark.read.parquet(f"{work}/invalid_lines").count()
    assert row.train_rows + row.test_rows == valid
    assert valid + invalid == lines.count()
    assert abs(row.train_rows / valid - 0.7) < 0.02
    assert predictions.count() == row.test_rows
    assert predictions.where(~F.col("prediction").isin(0.0, 1.0, 2.0)).count() == 0


def test_layout_is_chosen_from_files(spark, work, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "labeled_points.parquet")).select("line")
    lines = lines.union(spark.createDataFrame([("2 1:0.5",), ("2 1:0.5",), ("? 1:1",), ("1 1:2\r",)], "line string"))
    lines.repartition(3).write.option("lineSep", "\n").text(f"{work}/libsvm")
    layouts = ((4, 3), (4, 5, 4, 3))
    found = classification.choose_layout(spark, f"{work}/libsvm", work, layouts, folds=2).collect()
    points, invalid = spark.read.parquet(f"{work}/points"), spark.read.parquet(f"{work}/invalid_lines")
    assert [r.layout for r in found] == ["4-3", "4-5-4-3"]
    assert {r.rows for r in found} == {points.count()} and points.count() + invalid.count() == lines.count()
    best = max(found, key=lambda r: r.accuracy)  # the first of equals
    assert [r.chosen for r in found] == [r is best for r in found] and best.accuracy > 0.5
    model = MultilayerPerceptronClassificationModel.load(f"{work}/model")
    assert model.transform(points).count() == points.count()
    assert tuple(model.getLayers()) == layouts[found.index(best)]


def test_layouts_are_trained_on_all_cores(spark, work, monkeypatch):
    from glimmer.plans import classification
    lines = [(f"{i % 3} 1:{i % 3} 2:{i % 7}",) for i in range(300)]
    spark.createDataFrame(lines, "value string").coalesce(1).write.text(f"{work}/in")
    monkeypatch.setattr(classification, "TASK_POINTS", 10)
    train, tasks = classification.train_mlp, []

    def watched(points, layers):
        tasks.append(points.rdd.getNumPartitions())
        return train(points, layers, max_iter=2)
    monkeypatch.setattr(classification, "train_mlp", watched)
    got = classification.choose_layout(spark, f"{work}/in", work, folds=2).collect()
    assert [r.rows for r in got] == [300, 300] and sum(r.chosen for r in got) == 1
    assert tasks == [spark.sparkContext.defaultParallelism] * 5
