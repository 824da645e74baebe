"""Test data for the joined tables, the published table and locations."""

import math
from tests.examples import ONE_SITE, at, measured, published

SITE_AT_A = {"sites": ONE_SITE, "site_crossings": [(1, "A"), (1, "A")]}
SPLIT_HOUR = [
    measured(at(0), value, file=file) for file, value in [("f", 1), ("f", 3), ("g", 8)]
]
