"""Sensor positions and spatial clustering of sites and stations."""
