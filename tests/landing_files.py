"""Helpers that write small CSV landing folders for tests."""

from __future__ import annotations

import calendar
import datetime as dt
import os
import tempfile

# Price lists made up for the tests.
FIRST = """make,country,price
Toyota,JP,100
Toyota,JP,100
Ford,US,200
BMW,DE,300
Kia,KR,0
Fiat,IT,
,US,50
Audi,DE,100000
Seat,ES,100000
"""

SECOND = """make,country,price
Toyota,JP,130
Ford,US,100
BMW,DE,330
Kia,KR,80
Fiat,IT,90
,US,150
Audi,DE,119992
Seat,ES,119988
Tesla,US,500
"""


def new_dir(prefix: str = "run-") -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def land(folder: str, name: str, text: str, day: dt.date, hour: int = 10) -> str:
    """Write ``text`` as ``folder/name`` and stamp it as landed on ``day`` (UTC)."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    t = calendar.timegm(dt.datetime(day.year, day.month, day.day, hour).timetuple())
    os.utime(path, (t, t))
    return path
