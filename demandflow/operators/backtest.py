"""Rolling-origin backtests of any model over every series.

Fold ``k`` (0..F-1) of a series with ``n`` rows tests rows
``[n-(F-k)H, n-(F-k-1)H)`` and trains on all earlier rows. Folds become one
more key column: each panel row is expanded to the folds it trains or tests
(``explode`` inside the same stage, no shuffle), the ordinary forecaster runs
with keys ``keys + [fold]``, and predictions meet actuals in one join. Scores
pool all test points of a series; they are not a mean of fold scores.

On the gap-free panel a row's index is its day offset from the series'
first date, so fold membership needs only the per-series first and last
date, not a sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandflow.errors import InvalidArgumentError
from demandflow.functions.metrics import accuracy_aggs
from demandflow.models.base import ForecastModel, check_horizon
from demandflow.models.naive import SeasonalNaive
from demandflow.functions.rounding import round_half_even


def check_folds(folds: int) -> int:
    if not 1 <= int(folds) <= 12:
        raise InvalidArgumentError(f"folds must lie in [1, 12], got {folds}")
    return int(folds)


def _indexed(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    first = F.min("ds").over(part)
    return panel.withColumn("_first", first).withColumn("_idx", F.datediff(F.col("ds"), F.col("_first"))).withColumn(
        "_n", F.datediff(F.max("ds").over(part), F.col("_first")) + 1
    )


def backtest_splits(panel: DataFrame, folds: int = 4, horizon: int = 42, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Per series and fold: training size, last training date and the test window."""
    f, h = check_folds(folds), check_horizon(horizon)
    keys = list(keys)
    spans = panel.groupBy(*keys).agg(F.min("ds").alias("_first"), F.count(F.lit(1)).alias("_n"))
    ok = spans.filter(F.col("_n") >= (f + 1) * h)
    out = ok.select(*keys, "_first", "_n", F.explode(F.sequence(F.lit(0), F.lit(f - 1))).alias("fold"))
    start = F.col("_n") - (F.lit(f) - F.col("fold")) * h
    return out.select(
        *keys,
        F.col("fold").cast("int").alias("fold"),
        start.cast("long").alias("n_train"),
        F.date_add("_first", (start - 1).cast("int")).alias("train_end_ds"),
        F.date_add("_first", start.cast("int")).alias("test_start_ds"),
        F.date_add("_first", (start + h - 1).cast("int")).alias("test_end_ds"),
    )


def too_short(panel: DataFrame, folds: int = 4, horizon: int = 42, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Series too short for the backtest, with their row count and the rows needed."""
    f, h = check_folds(folds), check_horizon(horizon)
    spans = panel.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return spans.filter(F.col("n_rows") < (f + 1) * h).withColumn("n_required", F.lit((f + 1) * h).cast("long"))


def fold_frames(panel: DataFrame, folds: int = 4, horizon: int = 42, keys: Sequence[str] = ("store",)):
    """Training rows and test rows of every fold, both keyed by ``keys + [fold]``."""
    f, h = check_folds(folds), check_horizon(horizon)
    keys = list(keys)
    idx = _indexed(panel, keys).filter(F.col("_n") >= (f + 1) * h)
    extra = [c for c in panel.columns if c not in (*keys, "ds", "y")]
    expanded = idx.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(f - 1)))).withColumn(
        "_start", F.col("_n") - (F.lit(f) - F.col("fold")) * h
    )
    train = expanded.filter(F.col("_idx") < F.col("_start")).select(
        *keys, F.col("fold").cast("int").alias("fold"), "ds", "y", *extra
    )
    test = expanded.filter((F.col("_idx") >= F.col("_start")) & (F.col("_idx") < F.col("_start") + h)).select(
        *keys,
        F.col("fold").cast("int").alias("fold"),
        (F.col("_idx") - F.col("_start") + 1).cast("int").alias("step"),
        "ds",
        "y",
        *extra,
    )
    return train, test


def naive_predictions_in_place(panel: DataFrame, models: Sequence[SeasonalNaive], folds: int = 4, horizon: int = 42,
                               keys: Sequence[str] = ("store",)) -> DataFrame:
    """Seasonal-naive backtest computed beside the test rows, with no join; all ``models`` share one pass over the panel.

    Each panel row is expanded to the folds it trains or tests. One window
    per (series, fold, model) takes the residual std and the last season of the
    training rows; the test rows then read their forecast from it. The panel
    is already partitioned by series, which satisfies that window and the
    later per-series scoring, so the whole backtest adds no shuffle.
    """
    f, h = check_folds(folds), check_horizon(horizon)
    keys = list(keys)
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    rows = _indexed(panel, keys).withColumns({f"_d{i}": F.col("y") - F.lag("y", m.season).over(part.orderBy("ds")) for i, m in enumerate(models)})
    variants = F.array(*[
        F.struct(F.lit(m.name).alias("model"), F.lit(m.season).alias("_season"), F.lit(float(m.z)).alias("_z"), F.col(f"_d{i}").alias("_d"))
        for i, m in enumerate(models)
    ])
    rows = rows.filter(F.col("_n") >= (f + 1) * h).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(f - 1))))
    rows = rows.withColumn("_start", F.col("_n") - (F.lit(f) - F.col("fold")) * h).filter(F.col("_idx") < F.col("_start") + h)
    rows = rows.select(*keys, "fold", "ds", "y", "_idx", "_start", F.inline(variants))
    train, season = F.col("_idx") < F.col("_start"), F.col("_season")
    fw = Window.partitionBy(*keys, "fold", "model")
    recent = F.when(train & (F.col("_idx") >= F.col("_start") - season), F.struct("_idx", "y"))
    rows = rows.withColumn("_s", F.coalesce(F.stddev_samp(F.when(train, F.col("_d"))).over(fw), F.lit(0.0))).withColumn(
        "_tail", F.sort_array(F.collect_list(recent).over(fw)))
    test = rows.filter(~train).withColumn("step", (F.col("_idx") - F.col("_start") + 1).cast("int"))
    size = F.size("_tail")
    value = F.element_at(F.col("_tail"), (F.least(F.pmod(size + F.col("step") - 1, season), size - 1) + 1).cast("int")).getField("y")
    margin = F.col("_z") * F.col("_s")
    out = test.withColumn("yhat", value)
    return out.select(
        *keys, F.col("fold").cast("int").alias("fold"), "model", "step", "ds", "y", "yhat",
        F.greatest(F.col("yhat") - margin, F.lit(0.0)).alias("yhat_lower"), (F.col("yhat") + margin).alias("yhat_upper"),
    )


def backtest_predictions(panel: DataFrame, model: ForecastModel, folds: int = 4, horizon: int = 42,
                         keys: Sequence[str] = ("store",), use_regressors: bool = False) -> DataFrame:
    """Forecasts of each fold from its training rows, paired with the actual test values.

    With ``use_regressors`` the model sees the true test-window regressors as
    its future values. The seasonal-naive model runs in place, without a join.
    """
    keys = list(keys)
    if isinstance(model, SeasonalNaive) and not use_regressors:
        return naive_predictions_in_place(panel, [model], folds, horizon, keys)
    train, test = fold_frames(panel, folds, horizon, keys)
    fc = model.forecast(train, [*keys, "fold"], horizon, future=test.drop("y") if use_regressors else None)
    return _with_actuals(fc, test, keys)


def _with_actuals(forecasts: DataFrame, test: DataFrame, keys: list[str]) -> DataFrame:
    fk = [*keys, "fold"]
    actual = test.select(*fk, "step", "ds", "y")
    return actual.join(forecasts.drop("ds"), [*fk, "step"], "inner").select(
        *fk, "model", "step", "ds", "y", "yhat", "yhat_lower", "yhat_upper"
    )


def backtest_models(panel: DataFrame, models: Sequence[ForecastModel], folds: int = 4, horizon: int = 42,
                    keys: Sequence[str] = ("store",), use_regressors: bool = False) -> tuple[DataFrame, DataFrame]:
    """Backtest several models, each fitted once for every fold.

    Returns the predictions paired with actual values, and the failures (keys..., fold, model, error). A
    model that fails, for a series or altogether, is listed there and holds up no other.
    With ``use_regressors`` the true values of the test window are known ahead; seasonal-naive models ignore them.
    """
    keys = list(keys)
    train, test = fold_frames(panel, folds, horizon, keys)
    tested, failed = [], []
    for model in models:
        if isinstance(model, SeasonalNaive):
            tested.append(naive_predictions_in_place(panel, [model], folds, horizon, keys))
            continue
        found, missing = model.forecast_all(train, [*keys, "fold"], horizon, future=test.drop("y") if use_regressors else None)
        tested.append(_with_actuals(found, test, keys))
        failed.append(missing.select(*keys, "fold", F.lit(model.name).alias("model"), "error"))
    none = train.limit(0).select(*keys, "fold", F.lit("").alias("model"), F.lit("").alias("error"))
    return reduce(DataFrame.unionByName, tested), reduce(DataFrame.unionByName, failed, none)


def score(predictions: DataFrame, keys: Sequence[str], folds: int) -> DataFrame:
    """Seven accuracy measures pooled over all test points of each group."""
    keys = list(keys)
    return predictions.groupBy(*keys, "model").agg(*accuracy_aggs()).select(
        *keys, "model", F.lit(int(folds)).alias("folds"), "mae", "rmse", "mape", "smape", "wape", "bias", "bias_pct", "n"
    )


def backtest_metrics(panel: DataFrame, model: ForecastModel, folds: int = 4, horizon: int = 42,
                     keys: Sequence[str] = ("store",)) -> DataFrame:
    return score(backtest_predictions(panel, model, folds, horizon, keys), keys, folds)


def leaderboard(metrics: DataFrame, keys: Sequence[str] = ("store",), complete_n: int | None = None) -> DataFrame:
    """Rank models per series by ascending WAPE, undefined last, ties by model name.

    With ``complete_n`` a model missing test points of a series (it failed on
    some fold) is left out of that series' ranking.
    """
    keys = list(keys)
    if complete_n is not None:
        metrics = metrics.filter(F.col("n") == complete_n)
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    w = part.orderBy(F.col("wape").asc_nulls_last(), F.col("model").asc())
    return metrics.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "wape_2dp", round_half_even(F.col("wape"), 2)
    )


def interval_coverage(predictions: DataFrame, keys: Sequence[str] = ("store",), also: Sequence[Column] = ()) -> DataFrame:
    """Share of held-out actuals inside the forecast band, with the mean band width, per series and model.

    A calibrated 95% band covers about 95% of the test points; much less
    means the band understates forecast error. ``also`` adds aggregates.
    """
    keys = list(keys)
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    return predictions.groupBy(*keys, "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(inside.cast("double")).alias("coverage"),
        F.avg(F.col("yhat_upper") - F.col("yhat_lower")).alias("mean_width"),
        *also,
    )
