"""DataFrame -> DataFrame operators: reports, readings, data quality,
station dimension, forecasting features and the utilization model."""
