"""Test data for traffic counter records."""

from datetime import date

from tests.examples import at

TUESDAY = date(2025, 10, 21)
