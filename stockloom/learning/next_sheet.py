"""Predict sellouts and stock levels on the wholesaler's next sheet for each in-stock SKU.

A SKU's history is summarized as a *state*: its stock level, sales rate and increase over its usual
level, each binned on a coarse log scale. The history is aggregated by state and the models are fit
on those aggregates, so the cost of each training iteration does not grow with the data.

Each feed's latest snapshot is held out and only supplies the actual outcome reported with each
prediction. To avoid leakage, states use no future data, and the transition into that snapshot is
excluded from training.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockloom.layout import SKU_KEY
from stockloom.operators.levels import to_dated_levels
from stockloom.operators.snapshots import sku_window, get_adjacent_level
from stockloom.sources.inputs import InputTables, repartition_if_small
from stockloom.sources.scratch import materialize

# Cap on observed sales; further observations add no credibility to a SKU's estimated sales rate.
DEFAULT_TRUSTED_SALES = 4

_STATE_COLUMNS = ("log_level", "log_sales", "log_rise", "sales_seen")

_LEVEL_SQL = "greatest(expm1(log_level), 1)"
_SALES_SQL = "expm1(log_sales)"
_CREDIBILITY_SQL = "sales_seen / (sales_seen + 1)"
_FEATURES = {
    "level": "log_level",
    "scarcity": f"1 / {_LEVEL_SQL}",
    "root_scarcity": f"1 / sqrt({_LEVEL_SQL})",
    "trust": _CREDIBILITY_SQL,
    "trusted_scarcity": f"{_CREDIBILITY_SQL} / {_LEVEL_SQL}",
    "sales": "log_sales",
    "share_selling": f"{_CREDIBILITY_SQL} * least({_SALES_SQL} / {_LEVEL_SQL}, 1)",
    "pressure": f"{_CREDIBILITY_SQL} * {_SALES_SQL} / ({_SALES_SQL} + {_LEVEL_SQL})",
    "expected_fall": f"{_CREDIBILITY_SQL} * (log_level - log1p(greatest({_LEVEL_SQL} - {_SALES_SQL}, 0)))",
    "rise": "log_rise",
    "spike": "int(log_rise >= 2 AND log_level >= 4.5)",
    "spike_height": "if(log_level >= 4.5, log_rise, 0)",
    "bulk": "greatest(log_level - 5.5, 0)",
}


def predict_sellouts(
    spark: SparkSession, data_dir: str, *, trusted_sales: int = DEFAULT_TRUSTED_SALES
) -> DataFrame:
    """Predict each in-stock SKU's sellout probability on the next sheet, with the actual result."""
    states_df = _read_stock_states(spark, data_dir, trusted_sales)
    predictions_df = _fit_and_predict(states_df, "int(next_level <= 0)", "binomial")
    return predictions_df.selectExpr(
        *SKU_KEY,
        "quantity",
        "round(prediction, 6) AS risk",
        "next_level <= 0 AS sold_out",
    )


def forecast_stock_levels(
    spark: SparkSession, data_dir: str, *, trusted_sales: int = DEFAULT_TRUSTED_SALES
) -> DataFrame:
    """Forecast each SKU's quantity on the next sheet, as a fallback if it is late or unparseable.

    The regression target is the change in ``log1p(quantity)``.
    """
    label_sql = "log1p(next_level) - log1p(quantity)"
    predictions_df = _fit_and_predict(
        _read_stock_states(spark, data_dir, trusted_sales), label_sql, "gaussian"
    )
    forecast_sql = (
        "round(expm1(least(greatest(log1p(quantity) + prediction, 0), 700)), 6)"
    )
    return predictions_df.selectExpr(
        *SKU_KEY, "quantity", f"{forecast_sql} AS forecast", "next_level AS actual"
    )


def build_stock_states(
    levels_df: DataFrame, trusted_sales: int = DEFAULT_TRUSTED_SALES
) -> DataFrame:
    """Compute the state of each in-stock SKU per snapshot, with ``next_level`` floored at 0.

    ``snapshots_left`` is the number of later snapshots in the feed.
    """
    cumulative_window = sku_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = sku_window().rowsBetween(Window.unboundedPreceding, -1)
    transitions_df = levels_df.withColumns(
        {"before": get_adjacent_level(-1), "after": get_adjacent_level(1)}
    )
    # A drop to 1/20 of the previous level or less is treated as a typo correction, not a sale.
    units_sold = F.expr(
        "if(quantity <= before AND before < 20 * quantity, before - quantity, NULL)"
    )
    stats_df = transitions_df.where("quantity > 0").withColumns(
        {
            "sales": F.avg(units_sold).over(cumulative_window),
            "sales_seen": F.count(units_sold).over(cumulative_window),
            "usual": F.avg(F.log1p("quantity")).over(preceding_window),
        }
    )

    def quantize(log_sql: str, step: float) -> str:
        return f"rint(greatest({log_sql}, 0) / {step}) * {step}"

    return stats_df.selectExpr(
        *SKU_KEY,
        "quantity",
        "snapshot_count - snapshot_no AS snapshots_left",
        "if(after < 0, 0, after) AS next_level",
        f"{quantize('log1p(quantity)', 0.125)} AS log_level",
        f"{quantize('log1p(sales)', 0.25)} AS log_sales",
        f"{quantize('log1p(quantity) - usual', 1)} AS log_rise",
        f"least(sales_seen, {trusted_sales}) AS sales_seen",
    )


def _read_stock_states(
    spark: SparkSession, data_dir: str, trusted_sales: int
) -> DataFrame:
    levels_df = to_dated_levels(
        repartition_if_small(InputTables(spark, data_dir).stock_history())
    )
    return materialize(
        build_stock_states(levels_df, trusted_sales).where("snapshots_left > 0")
    )


def _fit_and_predict(states_df: DataFrame, label_sql: str, family: str) -> DataFrame:
    """Fit a GLM to the mean label of earlier transitions and add a ``prediction`` to the last."""
    train_df = (
        states_df.where("snapshots_left > 1 AND next_level IS NOT NULL")
        .groupBy(*_STATE_COLUMNS)
        .agg(F.expr(f"avg({label_sql}) AS label"), F.expr("count(*) AS weight"))
    )
    # Add one neutral example as a prior, so the fit succeeds even with too little history.
    prior_label = 0.5 if family == "binomial" else 0.0
    prior_df = states_df.sparkSession.range(0, 1, 1, 1).select(
        *(F.lit(0).alias(name) for name in _STATE_COLUMNS),
        F.lit(prior_label).alias("label"),
        F.lit(1).alias("weight"),
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=1e-4, tol=1e-3
        ),
    ]
    model = Pipeline(stages=stages).fit(
        materialize(_with_features(train_df.unionByName(prior_df)))
    )
    return model.transform(_with_features(states_df.where("snapshots_left = 1")))


def _with_features(states_df: DataFrame) -> DataFrame:
    return states_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _FEATURES.items())
    )
