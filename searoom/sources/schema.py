"""Schema definitions for AIS messages."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 26 fields of the feed, in CSV column order.
RECORD_FIELDS = {
    "ts_text": StringType(),
    "mobile_type": StringType(),
    "mmsi": LongType(),
    "lat": DoubleType(),
    "lon": DoubleType(),
    "nav_status": StringType(),
    "rot": DoubleType(),
    "sog": DoubleType(),
    "cog": DoubleType(),
    "heading": IntegerType(),
    "imo": StringType(),
    "callsign": StringType(),
    "vessel_name": StringType(),
    "ship_type": StringType(),
    "cargo_type": StringType(),
    "width_m": DoubleType(),
    "length_m": DoubleType(),
    "fix_device": StringType(),
    "draught_m": DoubleType(),
    "destination": StringType(),
    "eta_text": StringType(),
    "source_type": StringType(),
    "size_a": DoubleType(),
    "size_b": DoubleType(),
    "size_c": DoubleType(),
    "size_d": DoubleType(),
}

# A stored message has the record fields plus its delivery date, file_day.
MESSAGE_SCHEMA = StructType(
    [
        StructField(name, data_type)
        for name, data_type in {**RECORD_FIELDS, "file_day": DateType()}.items()
    ]
)
