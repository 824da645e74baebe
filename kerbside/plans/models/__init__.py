"""Models trained on the published hourly table: forecasting, day clustering and anomaly detection.

Functions here expect the output of `kerbside.plans.archive.published.normalize_measure_columns`.
"""
