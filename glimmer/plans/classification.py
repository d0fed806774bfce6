"""Classification: a multilayer perceptron on labelled points.

The split is keyed on ``line_id`` (a seeded hash), so the same rows land in
train and test on every run and under any partitioning. Training is MLlib's
L-BFGS over the distributed rows; only the weight vector travels to the driver.
"""

from __future__ import annotations

from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from glimmer.sources.libsvm import parse_labelled
from glimmer.workspace import write_table

LAYERS = (4, 5, 4, 3)
WIDE_LAYERS = (4, 25, 25, 3)
BLOCK_SIZE = 128
MAX_ITER = 100
SEED = 1234
TRAIN_SHARE = 0.7
#: Models of a cross-validation that are trained at the same time.
TRAINED_TOGETHER = 4
#: Points that are worth a task of their own in training.
TASK_POINTS = 10_000


def keyed_split(df: DataFrame, key: str, share: float = TRAIN_SHARE, seed: int = SEED
                ) -> tuple[DataFrame, DataFrame]:
    """Seeded split by a hash of ``key``: ``(train, test)``."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10_000))
    is_train = bucket < F.lit(int(round(share * 10_000)))
    return df.where(is_train), df.where(~is_train)


def train_mlp(train: DataFrame, layers: tuple[int, ...] = LAYERS, block_size: int = BLOCK_SIZE,
              max_iter: int = MAX_ITER, seed: int = SEED) -> MultilayerPerceptronClassificationModel:
    """Fit the classifier."""
    mlp = MultilayerPerceptronClassifier(layers=list(layers), blockSize=block_size,
                                         maxIter=max_iter, seed=seed)
    return mlp.fit(train)


def predict_labels(model: MultilayerPerceptronClassificationModel, df: DataFrame) -> DataFrame:
    """``(line_id, label, prediction)`` for every row."""
    return model.transform(df).select("line_id", "label", "prediction")


def classification_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: share of rows whose prediction equals the label."""
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return predictions.agg(F.avg(hit).alias("accuracy"))


def prepare(lines: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Parse the lines, set invalid ones aside in ``work/invalid_lines`` and
    split the valid ones: ``(train, test)``, both written to ``work``."""
    valid, invalid = parse_labelled(lines)
    write_table(invalid, f"{work}/invalid_lines")
    valid = write_table(valid, f"{work}/points")
    train, test = keyed_split(valid, "line_id")
    return train, test


def train_and_evaluate(lines: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Train on the train split; return ``(summary, predictions)`` where the
    summary row holds ``accuracy``, ``train_rows`` and ``test_rows``."""
    train, test = prepare(lines, work)
    model = train_mlp(train.cache())
    predictions = write_table(predict_labels(model, test), f"{work}/predictions")
    counts = train.agg(F.count("*").alias("train_rows")).crossJoin(
        test.agg(F.count("*").alias("test_rows")))
    summary = classification_accuracy(predictions).crossJoin(counts)
    train.unpersist()
    return summary.select("accuracy", "train_rows", "test_rows"), predictions


def choose_layout(spark: SparkSession, folder: str, work: str,
                  layouts: tuple[tuple[int, ...], ...] = (LAYERS, WIDE_LAYERS), folds: int = 5) -> DataFrame:
    """``(layout, rows, accuracy, chosen)`` of each network layout, by cross-validation on a folder of LIBSVM files.

    Lines are dealt to ``folds`` at random, repeated ones too, and each fold is predicted
    by a model that was trained on the others. The layout with the most right
    predictions is chosen, the first of equals, trained on all valid lines and saved in
    ``work/model``. Invalid lines are set aside in ``work/invalid_lines``.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    valid, invalid = parse_labelled(write_table(lines, f"{work}/lines"))
    write_table(invalid, f"{work}/invalid_lines")
    fold = F.pmod(F.xxhash64(F.lit(SEED), "line_id"), F.lit(folds))
    points = write_table(valid.withColumn("fold", fold), f"{work}/points")
    # points are so short that Spark reads very many of them in one task
    tasks = min(spark.sparkContext.defaultParallelism, points.count() // TASK_POINTS)
    if tasks > points.rdd.getNumPartitions():
        points = points.repartition(tasks)
    points = points.cache()
    points.count()  # once, before several models ask for them

    def predicted(run: tuple[tuple[int, ...], int]) -> Row:
        layers, held_out = run
        model = train_mlp(points.where(F.col("fold") != held_out), layers)
        return predict_labels(model, points.where(F.col("fold") == held_out)).agg(
            F.count("*"), F.count_if(F.col("prediction") == F.col("label"))).first()

    # each training is a chain of short jobs, whose gaps the others fill
    with ThreadPool(TRAINED_TOGETHER) as pool:
        hits = pool.map(inheritable_thread_target(spark)(predicted), list(product(layouts, range(folds))), chunksize=1)
    results = []
    for i, layers in enumerate(layouts):
        rows, right = (sum(column) for column in zip(*hits[i * folds:(i + 1) * folds]))
        results.append(("-".join(map(str, layers)), rows, right / max(rows, 1)))
    best = max(range(len(layouts)), key=lambda i: results[i][2])
    train_mlp(points, layouts[best]).save(f"{work}/model")
    points.unpersist()
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(results)],
                                 "layout string, rows bigint, accuracy double, chosen boolean")
