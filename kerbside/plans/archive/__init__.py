"""Pipelines that combine unpacked environment and traffic records into the published hourly table."""
