"""Month keys.  A month is the text ``yyyy-MM``; text order is time order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velozone.settings import BIKE_TIME_FORMATS

# Taxi and for-hire files are named <family>_tripdata_<yyyy-MM>.csv.
TRIP_FILE_MONTH_PATTERN = r"tripdata_(\d{4}-\d{2})\.csv"
# Bike files start with <yyyyMM>-.
BIKE_FILE_MONTH_PATTERN = r"^(\d{4})(\d{2})-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def trip_file_month(source_file) -> Column:
    """``yyyy-MM`` following ``tripdata_`` in a taxi file name; ``''`` when the name does not match."""
    return F.regexp_extract(_col(source_file), TRIP_FILE_MONTH_PATTERN, 1)


def bike_file_month(source_file) -> Column:
    """``yyyy-MM`` from a leading ``yyyyMM-`` of a bike file name; ``''`` when absent."""
    name = file_name(source_file)
    year = F.regexp_extract(name, BIKE_FILE_MONTH_PATTERN, 1)
    month = F.regexp_extract(name, BIKE_FILE_MONTH_PATTERN, 2)
    return F.when(year == "", F.lit("")).otherwise(F.concat(year, F.lit("-"), month))


def any_file_month(source_file) -> Column:
    """Month of a taxi file name, else of a bike file name, else ``''``."""
    taxi = trip_file_month(source_file)
    return F.when(taxi != "", taxi).otherwise(bike_file_month(source_file))


# Text shape of each known layout, so a value is parsed once with the one layout it can fit.
_FORMAT_SHAPES = {
    "M/d/yyyy H:mm:ss": r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$",
    "M/d/yyyy H:mm": r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$",
    "yyyy-MM-dd HH:mm:ss": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    "yyyy-MM-dd HH:mm:ss.SSSSSS": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}$",
}


def _parse_one(c: Column, fmt: str) -> Column:
    # try_to_timestamp decides validity (impossible dates give null); the wall clock itself is
    # read without any time zone, so the session's zone and its daylight-saving gaps never shift it.
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def parse_local_time(text, formats=BIKE_TIME_FORMATS) -> Column:
    """Parse wall-clock text in any of ``formats``; anything else (impossible dates too) gives null.

    The result is a ``timestamp_ntz``.  Parsing is strict, so ``2/30/2015`` or
    ``24:10:99`` never roll over into another day.  For the known layouts a
    cheap shape test picks the one layout to try, so failed parses (which
    are costly) are avoided.
    """
    c = _col(text)
    if all(f in _FORMAT_SHAPES for f in formats):
        parsed = None
        for fmt in formats:
            attempt = _parse_one(c, fmt)
            parsed = (F.when(c.rlike(_FORMAT_SHAPES[fmt]), attempt) if parsed is None
                      else parsed.when(c.rlike(_FORMAT_SHAPES[fmt]), attempt))
    else:
        parsed = F.coalesce(*[_parse_one(c, fmt) for fmt in formats])
    return parsed


def month_of(ts) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")
