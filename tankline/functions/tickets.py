"""Ticket domain constants and column expressions.

The allowed values, code tables and bounds below are the business rules of the
carrier ticket feed; the load spec and the rule suites are built from them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed fuel type names (decoded form).
VALID_FUEL_TYPES = [
    "Crude Oil",
    "Gasoline",
    "Diesel",
    "Jet Fuel",
    "Liquefied Natural Gas",
    "Liquefied Petroleum Gas",
    "Heavy Fuel Oil",
    "Marine Gas Oil",
    "Bunker Fuel",
]

# Allowed quantity unit names (decoded form).
VALID_QUANTITY_UNITS = ["Barrels", "Metric Tons", "Cubic Meters", "Gallons", "Liters", "Pounds"]

# Allowed currency codes (decoded form).
VALID_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "CNY"]

# Allowed transaction status names (decoded form).
VALID_STATUSES = ["Pending", "Completed", "Cancelled", "Refunded", "In Transit", "Delivered"]

# Inclusive plausibility bounds of a ticket line.
QUANTITY_RANGE = (Decimal("0.01"), Decimal("5000000"))
PRICE_RANGE = (Decimal("0.01"), Decimal("10000"))

# Columns a ticket line cannot be loaded without, in feed order.
REQUIRED_COLUMNS = [
    "ticket_id",
    "transaction_id",
    "transaction_date",
    "carrier_id",
    "vessel_id",
    "fuel_type",
    "quantity",
    "quantity_unit",
    "price_per_unit",
    "total_amount",
    "currency",
    "transaction_status",
]

# A port is three to five capital letters.
PORT_PATTERN = r"^[A-Z]{3,5}$"

# The line key of a ticket and the column that orders its versions.
LINE_KEY = ["ticket_id", "transaction_id"]
VERSION_COLUMN = "updated_at"
PARTITION_COLUMNS = ["year", "month", "day", "fuel_type"]


def normalise_port(c: Column) -> Column:
    """Trimmed, upper-cased port code."""
    return F.upper(F.trim(c))
