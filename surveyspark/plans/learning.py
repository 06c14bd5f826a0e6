"""Learning queries: feature rows, splits, class balance, feature statistics,
minority neighbours, SMOTE, classifiers, evaluation, training history,
scoring and the whole training job.

Splits come from seeded hashes of resp_id (test 20%, validation 10% of the
rest), so they are the same however the data is partitioned.  Only training
rows are oversampled, and models are always tested on original test rows.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.learning import features as feat
from surveyspark.learning.models import (
    LOGISTIC,
    MLP_NARROW,
    MLP_WIDE,
    ModelSpec,
    fit,
    fit_in_steps,
    metrics,
    probability_of_positive,
)
from surveyspark.learning.calibration import CalibratedModel, calibrate
from surveyspark.learning.saved import NoSavedNetwork, load_network, network_id, save_network
from surveyspark.operators.cleaning import clean
from surveyspark.operators.neighbours import approx_neighbours, exact_neighbours
from surveyspark.operators.smote import smote
from surveyspark.plans.cleaning import cleaned_responses
from surveyspark.plans.corrections import corrections_upsert
from surveyspark.sources.store import overwrite_table, written
from surveyspark.sources.workspace import job_dir, shared_root

SPLIT_SEED = 7
SMOTE_SEED = 42
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.1


def learning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.assemble_features(cleaned_responses(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """resp_id, the 24 unscaled features and the 0/1 diabetes label."""
    return learning_rows(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split by seeded hash of resp_id."""
    return feat.train_test_split(learning_rows(spark, data_dir), SPLIT_SEED, TEST_SHARE).select("resp_id", "label", "split")


def validation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """72/8/20 train/validation/test split by seeded hash of resp_id."""
    rows = feat.validation_holdout(learning_rows(spark, data_dir), SPLIT_SEED, TEST_SHARE, VALIDATION_SHARE)
    return rows.select("resp_id", "label", "split")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning rows per label, their share, and the synthetic rows each label needs to match the largest."""
    return feat.class_balance(learning_rows(spark, data_dir))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample standard deviation, minimum and maximum of each of the 24 features."""
    return feat.feature_statistics(learning_rows(spark, data_dir))


def _minority_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning_rows(spark, data_dir).where(F.col("label") == 1.0)


def _as_query(nb: DataFrame) -> DataFrame:
    return nb.select(F.col("id").alias("resp_id"), "rank", "neighbour_id", "distance")


def minority_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five nearest other respondents with diabetes, per respondent with diabetes."""
    return _as_query(exact_neighbours(spark, _minority_points(spark, data_dir), k=5, id_col="resp_id"))


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five nearest neighbours among respondents with diabetes."""
    return _as_query(approx_neighbours(spark, _minority_points(spark, data_dir), k=5, id_col="resp_id"))


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning rows balanced with synthetic minority rows (seed 42)."""
    return smote(spark, learning_rows(spark, data_dir), seed=SMOTE_SEED)


def split_rows(rows: DataFrame, with_validation: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training, validation and test rows, none of them oversampled.

    Learning passes over them many times, so they are cleaned and written once."""
    parts = written(feat.validation_holdout(rows, SPLIT_SEED, TEST_SHARE, VALIDATION_SHARE if with_validation else 0.0), "split-rows")
    return tuple(parts.where(F.col("split") == name).drop("split") for name in ("train", "validation", "test"))


def network_folder(spark: SparkSession, model_id: str) -> str:
    return os.path.join(shared_root(spark), "surveyspark", "networks", model_id)


def fitted_model(spark: SparkSession, train: DataFrame, spec: ModelSpec, validation: DataFrame | None = None):
    """Oversample ``train`` and fit ``spec``; returns the model, the number of training
    rows used and the network's id.

    A network is saved under an id of its parameters and rows, and the next call with
    the same ones loads it instead of training again.  With ``validation`` the model's
    history covers these rows too.  Other kinds of model have no id."""
    model_id = None
    if spec.kind == "adam":
        model_id = network_id(spec, *[t for t in (train, validation) if t is not None])
        try:
            model, _, n_train = load_network(spark, network_folder(spark, model_id))
            return model, n_train, model_id
        except NoSavedNetwork:
            pass
    rows = written(smote(spark, train, seed=SMOTE_SEED), "balanced-rows")
    if validation is None:
        model = fit(rows, spec)
    else:
        model, _ = fit_in_steps(rows, validation, spec)
    n_train = rows.count()
    if model_id:
        save_network(spark, model, network_folder(spark, model_id), model_id, n_train)
    return model, n_train, model_id


def held_out_metrics(model, n_train: int, test: DataFrame) -> DataFrame:
    """One row of metrics on test rows, with the number of training rows used."""
    return metrics(probability_of_positive(model, test)).select(
        F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
        F.col("accuracy").alias("test_accuracy"), F.col("log_loss").alias("test_log_loss"), "balanced_accuracy",
    )


def fit_and_test(spark: SparkSession, data_dir: str, spec: ModelSpec) -> tuple[PipelineModel, DataFrame]:
    """Fit on oversampled training rows, test on original test rows; returns
    the fitted model and one row of test metrics."""
    train, _, test = split_rows(learning_rows(spark, data_dir), with_validation=False)
    model, n_train, _ = fitted_model(spark, train, spec)
    return model, held_out_metrics(model, n_train, test)


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-layer logistic model: test metrics."""
    return fit_and_test(spark, data_dir, LOGISTIC)[1]


def mlp_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-64-32-32-16 network: test metrics."""
    return fit_and_test(spark, data_dir, MLP_NARROW)[1]


def mlp_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-128-64-32-16 network, the project's model: test metrics."""
    return fit_and_test(spark, data_dir, MLP_WIDE)[1]


def fit_classifier(spark: SparkSession, data_dir: str, spec: ModelSpec = MLP_WIDE) -> DataFrame:
    """Fit a chosen model on oversampled training rows with validation rows
    held out; one row describing the fit."""
    train, validation, _ = split_rows(learning_rows(spark, data_dir), with_validation=True)
    model, n_train, _ = fitted_model(spark, train, spec, validation if spec.kind == "adam" else None)
    if spec.kind == "adam":
        last = model.history[-1]
        measured = [last[k] for k in ("loss", "accuracy", "val_loss", "val_accuracy")]
    else:
        both = [metrics(probability_of_positive(model, rows)).first() for rows in (smote(spark, train, seed=SMOTE_SEED), validation)]
        measured = [m[k] for m in both for k in ("log_loss", "accuracy")]
    return spark.createDataFrame(
        [(spec.kind, "-".join(str(x) for x in spec.hidden) or "none", n_train, validation.count(), spec.max_iter, *map(float, measured))],
        "model STRING, hidden STRING, n_train BIGINT, n_validation BIGINT, iterations INT, "
        "train_log_loss DOUBLE, train_accuracy DOUBLE, val_log_loss DOUBLE, val_accuracy DOUBLE",
    )


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the wide network: n, accuracy, log_loss, positive_rate."""
    train, _, test = split_rows(learning_rows(spark, data_dir), with_validation=False)
    model = fitted_model(spark, train, MLP_WIDE)[0]
    return metrics(probability_of_positive(model, test)).select("n", "accuracy", "log_loss", "positive_rate")


HISTORY_SCHEMA = "iteration INT, loss DOUBLE, val_loss DOUBLE, accuracy DOUBLE, val_accuracy DOUBLE"


def write_history(spark: SparkSession, history: list[dict], path: str) -> None:
    rows = [(h["iteration"], h["loss"], h["val_loss"], h["accuracy"], h["val_accuracy"]) for h in history]
    overwrite_table(spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(1), path)


def training_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Loss and accuracy on training and validation rows after each epoch of the wide
    network's fit; written to a history table."""
    train, validation, _ = split_rows(learning_rows(spark, data_dir), with_validation=True)
    model = fitted_model(spark, train, MLP_WIDE, validation)[0]
    out_path = out_path or job_dir(spark, "training_history")
    write_history(spark, model.history, out_path)
    return spark.read.parquet(out_path).orderBy("iteration")


def scores(model, rows: DataFrame) -> DataFrame:
    """Probability of diabetes and prediction per row."""
    return probability_of_positive(model, rows).select(
        "resp_id", F.col("p").alias("probability"), (F.col("p") > 0.5).cast("int").alias("prediction"))


def score_respondents(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Risk probability and prediction for every cleaned respondent row,
    written to a scores table."""
    train, _, _ = split_rows(learning_rows(spark, data_dir), with_validation=False)
    model = fitted_model(spark, train, MLP_WIDE)[0]
    rows = feat.assemble_features(cleaned_responses(spark, data_dir), classes=None)
    out_path = out_path or job_dir(spark, "scores")
    overwrite_table(scores(model, rows), out_path)
    return spark.read.parquet(out_path)


def train_and_save(spark: SparkSession, data_dir: str, root: str) -> str:
    """Fit the wide network on the landed respondents and save it under ``root``, in
    place of the one there; returns its id."""
    train, _, _ = split_rows(learning_rows(spark, data_dir), with_validation=False)
    model, n_train, model_id = fitted_model(spark, train, MLP_WIDE)
    save_network(spark, model, root, model_id, n_train)
    return model_id


def score_from_saved(spark: SparkSession, respondents: DataFrame, root: str, out_path: str) -> DataFrame:
    """Score cleaned respondents with the network saved under ``root`` and write the
    scores; fails without a saved network."""
    model, model_id, _ = load_network(spark, root)
    rows = feat.assemble_features(respondents, classes=None)
    overwrite_table(scores(model, rows).withColumn("model_id", F.lit(model_id)), out_path)
    return spark.read.parquet(out_path)


def score_with_saved_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Train and save the wide network, then score the corrected respondents from the
    saved one, in a session of its own."""
    root = root or job_dir(spark, "saved_network")
    train_and_save(spark, data_dir, os.path.join(root, "network"))
    later = spark.newSession()
    respondents = clean(corrections_upsert(later, data_dir), carry=["resp_id"])
    return score_from_saved(later, respondents, os.path.join(root, "network"), os.path.join(root, "scores"))


def retrain_for_new_year(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Retrain the wide network when a new survey year has landed, and keep the better
    of it and the saved one.

    A fifth of the new year's respondents test both and train neither.  Returns one row
    per network; fails if there is no earlier year."""
    root = root or job_dir(spark, "yearly_network")
    cleaned = cleaned_responses(spark, data_dir, ("resp_id", "survey_year")).where("resp_id is not null")
    rows = written(feat.assemble_features(cleaned, carry=["survey_year"]).dropDuplicates(["resp_id"]), "yearly-rows")
    new_year = rows.agg(F.max("survey_year")).first()[0]
    new = F.col("survey_year") == new_year
    parts = feat.train_test_split(rows, SPLIT_SEED, TEST_SHARE).withColumn("split", F.when(new, F.col("split")).otherwise("earlier"))
    earlier, train, test = (parts.where(F.col("split").isin(*names)).drop("split", "survey_year") for names in (["earlier"], ["earlier", "train"], ["test"]))
    if earlier.isEmpty():
        raise ValueError(f"no respondents of a year before {new_year}")

    def measured(name: str, model, used: DataFrame) -> tuple:
        m = metrics(probability_of_positive(model, test)).first()
        return name, used.count(), m["n"], m["log_loss"], m["balanced_accuracy"]

    model, n_used, model_id = fitted_model(spark, earlier, MLP_WIDE)
    save_network(spark, model, root, model_id, n_used)
    before = measured("saved", load_network(spark, root)[0], earlier)
    model, n_used, model_id = fitted_model(spark, train, MLP_WIDE)
    after = measured("retrained", model, train)
    better = after[3] < before[3]
    if better:
        save_network(spark, model, root, model_id, n_used)
    return spark.createDataFrame([(*before, not better), (*after, better)],
                                 "model STRING, n_train BIGINT, n_test BIGINT, log_loss DOUBLE, balanced_accuracy DOUBLE, in_use BOOLEAN")


def calibrated_network(spark: SparkSession, data_dir: str) -> CalibratedModel:
    """The wide network fitted without validation and test rows, calibrated on the
    validation rows."""
    train, validation, _ = split_rows(learning_rows(spark, data_dir), with_validation=True)
    return calibrate(fitted_model(spark, train, MLP_WIDE, validation)[0], validation)


def calibrated_risk_scores(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The wide network's probability and a risk that matches observed rates, for every
    learning row; written to a table."""
    rows = feat.validation_holdout(learning_rows(spark, data_dir), SPLIT_SEED, TEST_SHARE, VALIDATION_SHARE)
    out_path = out_path or job_dir(spark, "risks")
    overwrite_table(calibrated_network(spark, data_dir).score(rows).select("resp_id", "label", "split", "probability", "risk"), out_path)
    return spark.read.parquet(out_path)


def train_on_rows(spark: SparkSession, rows: DataFrame, out_root: str) -> tuple[PipelineModel, DataFrame]:
    """The learning job on given learning rows (id, features, label): split
    with validation, oversample the training rows, fit the wide network
    recording its history (written under ``out_root``), test on original
    test rows.  Returns the fitted model and one metrics row."""
    train, validation, test = split_rows(rows, with_validation=True)
    model, n_train, _ = fitted_model(spark, train, MLP_WIDE, validation)
    write_history(spark, model.history, os.path.join(out_root, "history"))
    return model, held_out_metrics(model, n_train, test)


def train_diabetes_classifier_job(spark: SparkSession, data_dir: str, out_root: str | None = None
                                  ) -> tuple[PipelineModel, DataFrame]:
    """The whole learning job over the cleaned landed respondents."""
    return train_on_rows(spark, learning_rows(spark, data_dir), out_root or job_dir(spark, "training"))


def train_diabetes_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics row of the whole learning job."""
    return train_diabetes_classifier_job(spark, data_dir)[1]
