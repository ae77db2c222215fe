"""Regression jobs over observation data sets stored as CSV lines.

``observations`` holds (dataset, line_no, line) rows, each line ``y,x1,..,xk``.
A data set is fitted only if every line parses and all lines share one width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import regression as M
from corvid.session import work_dir
from corvid.sources.tables import read_table, spread
from corvid.sources.text_files import read_lines

DEFAULT_DATASET = "fleet-telemetry"


def parsed_observations(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    obs = read_table(spark, tables_dir, "observations")
    if dataset is not None:
        obs = obs.where(F.col("dataset") == dataset)
    return M.parse_lines(spread(obs))


def checked(parsed: DataFrame, name: str, keep: list[str]) -> DataFrame:
    """(keep..., y, x) of parsed lines; raises RegressionError if there are none or some cannot be used."""
    status = parsed.agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("bad"), F.min("width").alias("low"), F.max("width").alias("high")).first()
    if not status["lines"]:
        raise M.RegressionError(f"{name} has no rows")
    if status["bad"]:
        bad = [r["line"] for r in parsed.where(~F.col("valid")).select("line").limit(3).collect()]
        raise M.RegressionError(f"{name} has {status['bad']} lines that are no numbers, such as {bad}")
    if status["low"] != status["high"]:
        raise M.RegressionError(f"{name} has lines of {status['low']} to {status['high']} fields")
    return parsed.select(*keep, "y", "x")


def checked_dataset(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """(line_no, y, x) of one data set; raises RegressionError if it is missing or invalid."""
    return checked(parsed_observations(spark, tables_dir, dataset), f"data set {dataset!r}", ["line_no"])


def fitted(parsed: DataFrame, name: str) -> DataFrame:
    """(i, beta) of parsed lines, which are read once; a failure names the lines that caused it."""
    try:
        return M.ols(parsed)
    except M.RegressionError:
        checked(parsed, name, [])
        raise


def csv_regression(spark: SparkSession, path: str) -> DataFrame:
    """(i, beta) of the least-squares fit to a headerless CSV file, or a folder of them, with lines ``y,x1,..,xk``.

    Raises RegressionError if a line is blank or holds anything but numbers, if lines
    differ in length, or if columns are linearly dependent.
    """
    return fitted(M.parse_fields(spread(read_lines(spark, path)), ["line"]), path)


def read_observations(spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """(line_no, y, x) of one valid data set."""
    return checked_dataset(spark, tables_dir, dataset)


def design_matrix(spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """(line_no, y, z) with z = [1, x1..xk] for one valid data set."""
    return M.design_matrix(checked_dataset(spark, tables_dir, dataset), ["line_no"])


def validate_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(dataset, line_no, line, reason) of every bad line, stored as a quarantine table."""
    path = out_dir or work_dir(spark, "quarantine")
    M.quarantine(parsed_observations(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def normal_equations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dataset, i, j, value): summed X^T X (j >= 0) and X^T y (j = -1) of every valid data set."""
    return M.normal_equations(M.valid_observations(parsed_observations(spark, tables_dir)))


def gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.gram_matrix(normal_equations(spark, tables_dir))


def moment_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.moment_vector(normal_equations(spark, tables_dir))


def linear_regression(spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET, out_dir: str | None = None) -> DataFrame:
    """(i, beta) of one data set, intercept first; stored as Parquet.

    Every line is validated before fitting; an invalid data set or linearly
    dependent design columns raise RegressionError.
    """
    betas = fitted(parsed_observations(spark, tables_dir, dataset), f"data set {dataset!r}")
    path = out_dir or work_dir(spark, "linear_regression")
    betas.orderBy("i").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def regression_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dataset, status, i, beta) for every data set at once: 'ok', 'singular' or 'invalid'."""
    return M.regression_by_group(parsed_observations(spark, tables_dir))


def regression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dataset, i, beta, std_error, n, r_squared): how far the fit of each data set can be trusted."""
    return M.regression_report(parsed_observations(spark, tables_dir))


def regression_cross_validation(spark: SparkSession, tables_dir: str, folds: int = 5, out_dir: str | None = None) -> DataFrame:
    """(dataset, status, n, rmse, mean_rmse): how well each data set's model predicts lines it has not seen.

    Every line is predicted from the lines of all other folds; ``mean_rmse`` is the error of
    predicting their mean. The predictions are stored in ``out_dir``. A data set is 'singular'
    if one of its models is.
    """
    parsed = parsed_observations(spark, tables_dir).drop("line")
    path = out_dir or work_dir(spark, "cross-validation")
    M.fold_models(parsed, folds).write.mode("errorifexists").parquet(f"{path}/models")
    models = spark.read.parquet(f"{path}/models")
    M.held_out_predictions(parsed, models, folds).write.mode("errorifexists").parquet(f"{path}/predictions")
    status = models.groupBy("dataset").agg(F.when(F.bool_and(F.col("status") == "ok"), "ok").otherwise(F.max(F.when(F.col("status") != "ok", F.col("status")))).alias("status"))
    off = [F.sqrt(F.avg(F.pow(F.col("y") - F.col(c), 2))).alias(name) for c, name in (("predicted", "rmse"), ("mean_y", "mean_rmse"))]
    errors = spark.read.parquet(f"{path}/predictions").groupBy("dataset").agg(F.count("*").alias("n"), *off)
    found = status.join(errors, "dataset", "left")
    return found.select("dataset", "status", *(F.when(F.col("status") == "ok", F.col(c)).alias(c) for c in ("n", "rmse", "mean_rmse")))


def embeddings_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(i, beta) of the embeddings' label on their vector components (a wide fit)."""
    emb = read_table(spark, tables_dir, "embeddings")
    obs = emb.select(F.col("label").cast("double").alias("y"), F.col("embedding").cast("array<double>").alias("x"))
    return M.ols(obs)
