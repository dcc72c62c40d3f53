"""Explanation jobs: background statistics, local surrogates of the saved model and its worst errors."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.time import with_time_features
from clickscope.operators import evaluation as E
from clickscope.operators import explain as L
from clickscope.operators import mlp as M
from clickscope.operators.sampling import labelled_unique
from clickscope.plans.features import INDEXED_SLOT_NAMES, mixed_encode, modelling_rows, slot_columns
from clickscope.plans.preparation import run_name
from clickscope.plans.sample_track import load_model, train_local_mlp
from clickscope.plans.training import job_results, saved_model, saved_rows
from clickscope.sources.storage import job_dir
from clickscope.sources.tables import read_impressions

SEED = 42
BACKGROUND_SIZE = L.BACKGROUND_SIZE
SAMPLES = 5_000


def explainer_background(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean and scale of each sample-track feature slot over a 1,500-row background of training rows."""
    rows = modelling_rows(read_impressions(spark, table_dir))
    wide, names = mixed_encode(rows, F.col("split") == "train")
    background = L.background_rows(wide.where(F.col("split") == "train"), BACKGROUND_SIZE)
    aggs = []
    for i, slot in enumerate(slot_columns(names)):
        aggs += [F.avg(slot).alias(f"m{i}"), F.stddev_pop(slot).alias(f"s{i}")]
    stats = background.agg(*aggs)
    out = [F.struct(F.lit(i).alias("slot"), F.lit(n).alias("slot_name"), F.col(f"m{i}").alias("mean"),
                    F.when(F.col(f"s{i}") > 0, F.col(f"s{i}")).otherwise(F.lit(1.0)).alias("scale"))
           for i, n in enumerate(names)]
    return stats.select(F.explode(F.array(*out)).alias("r")).select("r.*")


def _model_parts(model: PipelineModel):
    features = PipelineModel(stages=model.stages[:-1])
    classifier = model.stages[-1]
    return features, classifier


def model_errors(spark: SparkSession, table_dir: str, n: int = 5) -> tuple[DataFrame, PipelineModel]:
    """The saved model's most confident false positives and negatives on the test rows, with their features."""
    _, model = saved_model(spark, table_dir)
    rows = saved_rows(spark, table_dir)
    test = rows.where(F.col("split") == "test")
    scored = model.transform(test).select(
        "id", F.col("click").cast("int").alias("y_true"), "features",
        vector_to_array("probability")[1].alias("y_score"),
    ).withColumn("y_pred", (F.col("y_score") > 0.5).cast("int")).withColumn("run", F.lit(1))
    worst = E.worst_errors(scored, ["run"], n).select("id", "error_type")
    return scored.join(F.broadcast(worst), "id"), model


def explain_model_rows(spark: SparkSession, table_dir: str, rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Surrogate explanations of ``rows`` (with a ``features`` vector) around the saved model."""
    features, classifier = _model_parts(model)
    train = saved_rows(spark, table_dir).where(F.col("split") == "train")
    background = features.transform(L.background_rows(train, BACKGROUND_SIZE))
    stats = L.background_stats(background, "features", INDEXED_SLOT_NAMES).orderBy("slot").collect()
    means = [r["mean"] for r in stats]
    scales = [r["scale"] for r in stats]

    def score_copies(copies: DataFrame) -> DataFrame:
        return classifier.transform(copies).withColumn("target", vector_to_array("probability")[1])

    return L.explain_rows(rows, "features", score_copies, INDEXED_SLOT_NAMES, means, scales, SAMPLES, 10, SEED)


def local_explanations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Surrogate weights of the saved model's worst test errors, ten features per explained row."""
    errors, model = model_errors(spark, table_dir)
    return explain_model_rows(spark, table_dir, errors, model)


def explain_errors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Explains the saved model's worst errors and stores their strongest positive and negative drivers."""
    weights = local_explanations(spark, table_dir).withColumn("run_id", F.lit(0).cast("long"))
    drivers = E.signed_drivers(weights, ["run_id", "id"], 5)
    out = f"{job_dir(spark, 'explain_errors', run_name(table_dir))}/drivers"
    drivers.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sample_track_explanations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Surrogate weights of the sample track's worst test errors, in the slots of its own reloaded pipeline.

    Copies are drawn around the background rows that the training job kept. A positive weight favours a click; weights
    are per standard deviation of the slot.
    """
    folder = job_results(spark, table_dir, "train_local_mlp", train_local_mlp)
    slots, weights, encoders = load_model(spark, folder)
    predictions = spark.read.parquet(f"{folder}/predictions").withColumn("run", F.lit(1))
    # At most five errors of each kind.
    worst = E.worst_errors(predictions, ["run"], 5).select("id", "error_type", "y_score")
    raw = labelled_unique(read_impressions(spark, table_dir).join(F.broadcast(worst.select("id")), "id", "left_semi"))
    encoded = encoders.encode(with_time_features(raw), ["id"])
    rows = encoded.select("id", array_to_vector("slots").alias("features"))
    background = spark.read.parquet(f"{folder}/background").select(array_to_vector("features").alias("features"))
    stats = L.background_stats(background, "features", slots).orderBy("slot").collect()

    def score_copies(copies: DataFrame) -> DataFrame:
        return M.score(copies.withColumn("point", F.col("x")), {0: weights}, "point", ["id", "sample", "x"]).withColumnRenamed("y_score", "target")

    explained = L.explain_rows(rows, "features", score_copies, slots, [r["mean"] for r in stats], [r["scale"] for r in stats],
                               SAMPLES, 10, SEED)
    order = Window.partitionBy("id").orderBy(F.abs("weight").desc(), "feature")
    out = f"{job_dir(spark, 'sample_track_explanations', run_name(table_dir))}/weights"
    explained.join(F.broadcast(worst), "id").select(
        "id", "error_type", "y_score", F.row_number().over(order).alias("rank"), "feature", "weight").write.mode(
        "overwrite").parquet(out)
    return spark.read.parquet(out)
