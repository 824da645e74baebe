"""Test data for delivered files and hourly CSV sheets."""

from datetime import date, datetime
from tests.builders import hourly_range, sample

SEP, DEC = date(2025, 9, 8), date(2025, 12, 6)
WEEK = hourly_range(SEP)
TRAFFIC_HEADER = "datetime;traffic_pkw_total;traffic_pkw_avg_speed"


def make_sheet(sheet_id, kind, *lines, study=1, week=SEP):
    return sheet_id, study, week, kind, "\r\n".join(map(str, lines))
