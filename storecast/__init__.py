"""Daily multi-store sales forecasting on Spark."""

from storecast.config import NetworkSettings, Settings, TreeSettings
from storecast.operators.cleaning import clean_metadata, clean_reports
from storecast.plans.training import forecast_sales, train_and_forecast
from storecast.sources.workspace import Workspace

__all__ = [
    "NetworkSettings",
    "Settings",
    "TreeSettings",
    "Workspace",
    "forecast_sales",
    "train_and_forecast",
]
