"""Descriptive analyses of the published hourly table.

Functions here expect the output of `kerbside.plans.archive.published.normalize_measure_columns`.
"""
