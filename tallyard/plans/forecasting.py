"""Jobs that forecast monthly demand for the three months after a ``cutoff`` month and evaluate the forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.commerce import back_office
from tallyard.operators.core.grain import variant_catalog
from tallyard.operators.demand import forecast
from tallyard.operators.demand.demand_model import (
    MIN_MONTHS_FOR_SEASONALITY,
    DemandModel,
)
from tallyard.operators.demand.forecast import HORIZON, MovingAverage, month_after
from tallyard.operators.ingest.records import read_columns
from tallyard.plans.defaults import FORECAST_PRODUCT, LAST_TRAINING_MONTH
from tallyard.plans.ingestion import open_csv_folder
from tallyard.sources.retail import RetailTables
from tallyard.sources.scratch import materialize

BY_PRODUCT = ["product_id"]

METHODS = {
    "rounded_up": MovingAverage(),
    "unrounded": MovingAverage(round_up=False),
    "zero_filled": MovingAverage(fill_gaps=True),
}


def demand_lines(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_TRAINING_MONTH
) -> DataFrame:
    """Return paid or confirmed line items for active products, through the end of the forecast horizon."""
    return forecast.demand_lines(
        RetailTables(spark, data_dir), before=month_after(cutoff, HORIZON + 1)
    )


def monthly_demand(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_TRAINING_MONTH
) -> DataFrame:
    """Return monthly units per product, labelled as training or test data."""
    demand_df = forecast.catalog_demand(
        RetailTables(spark, data_dir), month_after(cutoff, HORIZON + 1), BY_PRODUCT
    )
    return forecast.temporal_split(demand_df, cutoff)


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    product_name: str = FORECAST_PRODUCT,
    cutoff: date = LAST_TRAINING_MONTH,
) -> DataFrame:
    """Return the moving-average forecast for the named product, evaluated against actual sales."""
    return forecast.product_forecast(
        RetailTables(spark, data_dir), product_name, cutoff
    )


def catalog_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_TRAINING_MONTH
) -> DataFrame:
    """Return the moving-average forecast for every product, with actual units and absolute error per month."""
    predictions_df = forecast.moving_average_forecast(
        monthly_demand(spark, data_dir, cutoff), BY_PRODUCT, cutoff
    )
    return predictions_df.select(
        "product_id", "month", "predicted_units", "actual_units", "absolute_error"
    )


def catalog_forecast_accuracy(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_TRAINING_MONTH
) -> DataFrame:
    """Compare moving-average accuracy per product name across rounding and gap-filling methods."""
    demand_df = forecast.catalog_demand(
        RetailTables(spark, data_dir),
        month_after(cutoff, HORIZON + 1),
        ["product_name"],
    )
    return forecast.compare_methods(
        demand_df.filter("product_name IS NOT NULL"), ["product_name"], cutoff, METHODS
    )


def rolling_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: date = date(2024, 1, 1),
    last_cutoff: date = LAST_TRAINING_MONTH,
) -> DataFrame:
    """Backtest the moving average across all products at each monthly cutoff, showing error by season and horizon."""
    demand_df = monthly_demand(spark, data_dir, last_cutoff)
    predictions_df = forecast.moving_average_forecast(
        demand_df, BY_PRODUCT, first_cutoff, last_cutoff
    )
    return forecast.forecast_accuracy(predictions_df, ["cutoff", "step"]).selectExpr(
        "cutoff",
        "step",
        "predictions AS series",
        "predicted_total",
        "actual_total",
        "total_error / predictions AS mae",
    )


def learned_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_TRAINING_MONTH,
    months_for_season: int = MIN_MONTHS_FOR_SEASONALITY,
) -> DataFrame:
    """Forecast demand per product with trend and seasonality, alongside a three-month moving-average baseline."""
    demand_df = materialize(monthly_demand(spark, data_dir, cutoff), "monthly-demand")
    return DemandModel.fit(demand_df, BY_PRODUCT, cutoff, months_for_season).predict(
        demand_df, BY_PRODUCT
    )


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_TRAINING_MONTH,
    file_name: str = "stock_levels.csv",
) -> DataFrame:
    """Compare each product's forecast over the horizon with its stock on hand, and compute the reorder quantity."""
    stock_df = read_columns(
        open_csv_folder(spark, data_dir), file_name, back_office.STOCK_SCHEMA
    )
    catalog_df = variant_catalog(RetailTables(spark, data_dir), active_only=True)
    return back_office.stock_cover(
        catalog_demand_forecast(spark, data_dir, cutoff), stock_df, catalog_df
    )
