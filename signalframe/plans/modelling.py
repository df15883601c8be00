"""Modelling jobs: clustering, selection, tuning and scoring per instrument."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.columns import FEATURE_COLUMNS
from signalframe.operators import evaluation as EV
from signalframe.operators import features as FE
from signalframe.operators import modelling as MO
from signalframe.operators import risk as R
from signalframe.operators import summary as SU
from signalframe.operators import trades as T
from signalframe.plans import backtest as BT
from signalframe.plans.features import clean, feature_table, split_table
from signalframe.plans.ingest import bars_of_days
from signalframe.session import checkpoint_dir, is_stored, materialize, scratch_path, stored_by_symbol
from signalframe.sources import results as RS
from signalframe.sources.tables import read_table


def elbow_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means cost curve per symbol and its knee."""
    return MO.elbow_k(split_table(spark, data_dir), FEATURE_COLUMNS)


def cluster_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means cluster id of every row, fitted on training rows per symbol."""
    return MO.cluster_feature(split_table(spark, data_dir), FEATURE_COLUMNS)


def rfe_select(spark: SparkSession, data_dir: str, n_keep: int = 15) -> DataFrame:
    """Recursive feature elimination per symbol."""
    return MO.rfe_select(split_table(spark, data_dir), FEATURE_COLUMNS, n_keep)


def importance_select(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """Boosted-tree importance selection per symbol."""
    return MO.importance_select(split_table(spark, data_dir), FEATURE_COLUMNS, ratio)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-stage selection chain per symbol."""
    return MO.select_features(split_table(spark, data_dir), FEATURE_COLUMNS)


#: Fewest training rows that form three validation folds.
LEAST_TRAIN_ROWS = 4


def _train_rows(split: DataFrame) -> DataFrame:
    return split.groupBy("symbol").agg(F.count_if(F.col("split") == "train").alias("train_rows"))


def _fitted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The fitted preparation of every symbol and its prepared rows, both stored for reuse.

    Symbols too short for validation folds are left out; ``skipped_symbols`` lists them.
    """
    split = materialize(split_table(spark, data_dir), "split")
    enough = _train_rows(split).where(F.col("train_rows") >= LEAST_TRAIN_ROWS)
    rows = split.join(enough, "symbol", "left_semi").select("symbol", "trade_date", "split", "label", *FEATURE_COLUMNS)
    preparation = materialize(MO.fit_preparation(rows, FEATURE_COLUMNS), "preparation")
    return preparation, materialize(MO.prepare(rows, preparation, FEATURE_COLUMNS), "design")


def design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized selected features plus cluster id of every labelled row."""
    return _fitted(spark, data_dir)[1]


def candidates(spark: SparkSession, data_dir: str) -> list[dict]:
    return MO.candidate_list(read_table(spark, data_dir, "tuning_grid"))


def _folds(d: DataFrame) -> DataFrame:
    return FE.time_series_folds(d.where(F.col("split") == "train").select("symbol", "trade_date"), 3)


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree fit per symbol and tuning candidate on the training rows."""
    return MO.fit_boosted(design(spark, data_dir), candidates(spark, data_dir))


def _fold_scores(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return materialize(MO.grid_search(rows, _folds(rows), candidates(spark, data_dir)), "folds")


def grid_search(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fold AUC of every candidate per symbol.

    The best candidate of each family is fitted on all training rows and stored
    at ``path``, or below the checkpoint folder; failed fits have a null AUC.
    """
    rows = design(spark, data_dir)
    folds = _fold_scores(spark, data_dir, rows)
    materialize(MO.refit_models(rows, MO.cv_summary(folds), candidates(spark, data_dir)), "models", path)
    return folds


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of fold AUCs per candidate; each family's best."""
    return MO.cv_summary(_fold_scores(spark, data_dir, design(spark, data_dir)))


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of each family's refitted best candidate."""
    rows = design(spark, data_dir)
    return MO.score_models(rows, MO.cv_summary(_fold_scores(spark, data_dir, rows)), candidates(spark, data_dir))


def skipped_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose training rows are too few to form three validation folds."""
    return _train_rows(split_table(spark, data_dir)).where(F.col("train_rows") < LEAST_TRAIN_ROWS)


def write_modelling_outputs(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Store the outputs of the modelling job below ``path`` and return the stored predictions."""
    preparation, rows = _fitted(spark, data_dir)
    folds = _fold_scores(spark, data_dir, rows)
    summary = MO.cv_summary(folds)
    materialize(preparation, path=f"{path}/preparations")
    materialize(summary, path=f"{path}/model_settings")
    materialize(folds.where(F.col("auc").isNull()), path=f"{path}/failed_fits")
    materialize(skipped_symbols(spark, data_dir), path=f"{path}/skipped_symbols")
    models = materialize(MO.refit_models(rows, summary, candidates(spark, data_dir)), path=f"{path}/models")
    return stored_by_symbol(MO.score_rows(rows.where("split = 'test'"), models), f"{path}/predictions")


def _training_log(spark: SparkSession, data_dir: str) -> str:
    """Where the finished trainings on one data folder are listed."""
    return f"{checkpoint_dir(spark).rstrip('/')}/trainings-{sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def train_and_score(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Whole modelling job from raw deliveries to stored test-set predictions.

    Writes predictions, preparations (scalers, selections, cluster centres), models,
    their settings, failed fits and skipped symbols below ``path``, or below the checkpoint
    folder.  The training is listed once all of it is written, so later jobs find the
    newest complete one.
    """
    path = path or scratch_path(spark, "modelling")
    predictions = write_modelling_outputs(spark, data_dir, path)
    spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("finished_at")) \
        .write.mode("append").parquet(_training_log(spark, data_dir))
    return predictions


def stored_training(spark: SparkSession, data_dir: str) -> str:
    """Folder of the newest training on ``data_dir``; trains first if there is none."""
    log = _training_log(spark, data_dir)
    if not is_stored(spark, log):
        train_and_score(spark, data_dir)
    return spark.read.parquet(log).orderBy(F.desc("finished_at")).first().path


def newest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last complete feature row of each symbol, whose next return isn't known yet."""
    return FE.newest_rows(FE.feature_rows(clean(spark, data_dir)))


def predict_next_day(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Probability of a rise after each symbol's newest day, under each of its stored models.

    ``path`` is the folder of a training; by default the newest one on the same data is
    used.  Nothing is fitted if there is one.  ``symbols_without_model`` lists the
    symbols that get no prediction.
    """
    path = path or stored_training(spark, data_dir)
    rows = MO.prepare(newest_features(spark, data_dir), spark.read.parquet(f"{path}/preparations"), FEATURE_COLUMNS)
    return MO.score_rows(rows, spark.read.parquet(f"{path}/models"))


def symbols_without_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Symbols with a newest day to score but without a stored model, and that day."""
    models = spark.read.parquet(f"{path or stored_training(spark, data_dir)}/models")
    return newest_features(spark, data_dir).select("symbol", "trade_date").join(models, "symbol", "left_anti")


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample predictions of whole histories, learning anew for every calendar year.

    ``unlearnable_years`` lists the symbols and years left out.
    """
    return MO.walk_forward_scores(feature_table(spark, data_dir), FEATURE_COLUMNS)


def unlearnable_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols and years whose earlier rows lack either label, so that nothing can be learnt for them."""
    return MO.unlearnable_years(feature_table(spark, data_dir))


def run_research(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Whole research run: prepare, tune, score, evaluate and backtest every stored
    strategy, then save one summary document below ``path`` or the checkpoint folder.

    The new run gets the id following the stored runs.
    """
    last = read_table(spark, data_dir, "run_results").agg(F.max("run_id").alias("m")).first().m
    scored = materialize(train_and_score(spark, data_dir).select(
        F.lit(int(last or 0) + 1).cast("bigint").alias("run_id"), "model", "symbol", "trade_date",
        "probability", F.col("prediction").alias("predicted"), "label"), "scored")
    scores = scored.drop("label")
    strategies = BT.strategies(spark, data_dir)
    bars = materialize(T.attach_signals(scores, bars_of_days(spark, data_dir, scores, ["open", "close"])), "test-bars")
    metrics = R.equity_metrics(BT.every_strategy(bars, strategies, with_trades=False)[0])
    summary, error = RS.write_results(SU.run_summary(scores, scored, metrics, strategies), path or scratch_path(spark, "run-summary"))
    if error:
        raise RuntimeError(error)
    return summary.join(EV.evaluate_runs(scored, ["run_id"]).select("run_id", F.col("auc").alias("pooled_auc")), "run_id", "left")
