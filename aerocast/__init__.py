"""aerocast: PySpark jobs for preparing, forecasting and evaluating hourly PM10 sensor series.

Every public function maps DataFrames to DataFrames (or reads tables from a folder and returns
a DataFrame), so the whole flow from raw deliveries to forecasts and accuracy reports stays a
lazy Spark plan that Catalyst can prune, push down and parallelise.
"""

__version__ = "0.1.0"
