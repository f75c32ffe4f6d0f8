"""Small statistical models, fitted and applied with Spark: log volume, stall risk and change anomalies."""
