"""Code lists of the trip record and the constants the warehouse is built on.

The four small dimensions start from these lists; their surrogate keys run
from 1 in the order given here (so rate code 99 has key 7 and flag ``Y``
has key 1).
"""

from __future__ import annotations

# Rate codes and their labels, in key order.
RATE_CODES: list[tuple[int, str]] = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
    (99, "Unknown"),
]

# Payment types and their labels, in key order.
PAYMENT_TYPES: list[tuple[int, str]] = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Meter vendors and their names, in key order.
VENDORS: list[tuple[int, str]] = [
    (1, "Creative Mobile Technologies, LLC"),
    (2, "VeriFone Inc"),
    (6, "CMT Taxi"),
    (7, "VeriFone Taxi"),
]

# Store-and-forward flag values and their labels, in key order.
STORE_AND_FWD_FLAGS: list[tuple[str, str]] = [
    ("Y", "Store and forward trip"),
    ("N", "Not a store and forward trip"),
]

# Monthly file naming: yellow_tripdata_<year>-<month>.parquet
MONTHLY_FILE_PREFIX = "yellow_tripdata_"
MONTHLY_FILE_SUFFIX = ".parquet"
MONTHLY_FILE_PATTERN = r"^yellow_tripdata_(\d{4})-(\d{2})\.parquet$"

# The lineage backfill always writes this year, whatever the pickup year.
BACKFILL_YEAR = 2025

# Loaded period of the raw table: January to March 2025, end exclusive.
LOADED_PERIOD_START = "2025-01-01 00:00:00"
LOADED_PERIOD_END = "2025-04-01 00:00:00"

# Passenger counts a clean trip may carry, both ends inclusive.
MIN_PASSENGERS = 1
MAX_PASSENGERS = 6
