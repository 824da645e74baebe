"""Pipelines that turn raw street-side air-quality, weather and traffic data into hourly tables."""

from kerbside.model import ARCHIVE_WEEK, DECEMBER, MEASURES, SEPTEMBER, Campaign, Period
from kerbside.session import build_session

__all__ = [
    "ARCHIVE_WEEK",
    "DECEMBER",
    "MEASURES",
    "SEPTEMBER",
    "Campaign",
    "Period",
    "build_session",
]
