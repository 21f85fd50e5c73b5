"""Column names, value lists and band specifications shared by every job.

Everything here is data, not logic: the jobs take these as default
parameters so a caller can swap any of them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen source columns of a delivery record, in file order.
SOURCE_COLUMNS = (
    "delivery_id",
    "delivery_partner",
    "package_type",
    "vehicle_type",
    "delivery_mode",
    "region",
    "weather_condition",
    "distance_km",
    "package_weight_kg",
    "delivery_time_hours",
    "expected_time_hours",
    "delayed",
    "delivery_status",
    "delivery_rating",
    "delivery_cost",
)

# Label columns that are stripped, lower-cased and given the missing label.
CATEGORY_COLUMNS = (
    "delivery_partner",
    "package_type",
    "vehicle_type",
    "delivery_mode",
    "region",
    "weather_condition",
    "delayed",
    "delivery_status",
)

# Text columns parsed as plain decimal numbers.
NUMERIC_COLUMNS = (
    "delivery_id",
    "distance_km",
    "package_weight_kg",
    "delivery_rating",
    "delivery_cost",
)

# Durations stored as epoch timestamps whose nanosecond digits hold whole hours.
HOUR_COLUMNS = ("delivery_time_hours", "expected_time_hours")

# Metadata added by the landing zone; passed through untouched.
LANDING_COLUMNS = ("source_file", "recorded_at", "received_at")

# Metadata added by the spreadsheet upload tool; passed through untouched.
UPLOAD_COLUMNS = ("uploaded_at", "sheet_name")

# Tokens that a default pandas CSV read treats as missing (plus the empty field).
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Label given to a missing category value (what str() of a float NaN prints).
MISSING_LABEL = "nan"

# Band specifications: (lower edge, upper edge, label), open on the left and
# closed on the right, in display order.
DISTANCE_BANDS = (
    (0.0, 100.0, "Short (0-100 km)"),
    (100.0, 200.0, "Medium (100-200 km)"),
    (200.0, 300.0, "Long (200-300 km)"),
)
WEIGHT_BANDS = (
    (0.0, 17.0, "Light (0-17 kg)"),
    (17.0, 33.0, "Medium (17-33 kg)"),
    (33.0, 51.0, "Heavy (33-51 kg)"),
)
RATING_BANDS = (
    (0.0, 2.0, "Low (1-2)"),
    (2.0, 3.0, "Medium (3)"),
    (3.0, 5.0, "High (4-5)"),
)

# Status values that drive the flags and the performance category.
STATUS_DELIVERED = "delivered"
STATUS_DELAYED = "delayed"
STATUS_FAILED = "failed"
DELAYED_YES = "yes"

# The seven dimensions a dashboard selection can filter, with the column each
# one filters and the heading shown for it.
FILTER_DIMENSIONS = (
    ("partner", "delivery_partner", "Partner"),
    ("region", "region", "Region"),
    ("mode", "delivery_mode", "Delivery Mode"),
    ("vehicle", "vehicle_type", "Vehicle Type"),
    ("weather", "weather_condition", "Weather"),
    ("package", "package_type", "Package Type"),
    ("status", "delivery_status", "Delivery Status"),
)

# Dimensions that get a scorecard, in the order the reports list them.
SCORECARD_DIMENSIONS = (
    "delivery_partner",
    "region",
    "delivery_mode",
    "vehicle_type",
    "weather_condition",
    "package_type",
    "distance_band",
    "weight_band",
)

# Every source column arrives as text.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS])

# Landed delivery files: the text columns plus the landing metadata.
LANDED_SCHEMA = T.StructType(
    list(RAW_TEXT_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("recorded_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)
