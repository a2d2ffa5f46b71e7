"""Enrich locations with state attributes and market tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.functions.sql import first_matching_label, literal, literals
from martwright.functions.text import decode

# Two-letter codes for states and union territories, and the default for unmapped values.
STATE_CODES = {
    "Delhi": "DL",
    "Maharashtra": "MH",
    "Uttar Pradesh": "UP",
    "Gujarat": "GJ",
    "Rajasthan": "RJ",
    "Kerala": "KL",
    "Punjab": "PB",
    "Karnataka": "KA",
    "Madhya Pradesh": "MP",
    "Odisha": "OR",
    "Chandigarh": "CH",
    "West Bengal": "WB",
    "Sikkim": "SK",
    "Andhra Pradesh": "AP",
    "Assam": "AS",
    "Jammu and Kashmir": "JK",
    "Puducherry": "PY",
    "Uttarakhand": "UK",
    "Himachal Pradesh": "HP",
    "Tamil Nadu": "TN",
    "Goa": "GA",
    "Telangana": "TG",
    "Chhattisgarh": "CG",
    "Jharkhand": "JH",
    "Bihar": "BR",
}
UNKNOWN_STATE = "UN"

# Union territory codes, and the city flagged as capital for each listed state code.
UNION_TERRITORIES = ("DL", "CH", "PY", "JK")
CAPITALS = {"DL": "New Delhi", "MH": "Mumbai"}

# Mapping from source to published state names, where they differ.
STATE_NAMES = {"Delhi": "New Delhi"}

# Cities in the top two market tiers, and the default tier for all other cities.
MARKET_TIERS = {
    "TIER_1": (
        "Mumbai",
        "Delhi",
        "Bengaluru",
        "Hyderabad",
        "Chennai",
        "Kolkata",
        "Pune",
        "Ahmedabad",
    ),
    "TIER_2": (
        "Jaipur",
        "Lucknow",
        "Kanpur",
        "Nagpur",
        "Indore",
        "Bhopal",
        "Patna",
        "Vadodara",
        "Coimbatore",
        "Ludhiana",
        "Agra",
        "Nashik",
        "Ranchi",
        "Meerut",
        "Raipur",
        "Guwahati",
        "Chandigarh",
    ),
}
LOWEST_TIER = "TIER_3_OR_BELOW"

GEOGRAPHY_COLUMNS = (
    "state_iso",
    "is_union_territory",
    "is_state_capital_city",
    "market_tier",
)


def add_geography(locations: DataFrame) -> DataFrame:
    """Add the `GEOGRAPHY_COLUMNS`, using exact matches on the source ``city`` and ``state``."""
    state_code = decode("state", STATE_CODES, default=literal(UNKNOWN_STATE))
    tier_conditions = {
        tier: f"city IN ({literals(cities)})" for tier, cities in MARKET_TIERS.items()
    }
    return locations.selectExpr(
        "* EXCEPT (state)",
        f"{decode('state', STATE_NAMES, default='state')} AS state",
        f"{state_code} AS state_iso",
        f"{state_code} IN ({literals(UNION_TERRITORIES)}) AS is_union_territory",
        f"city <=> {decode(state_code, CAPITALS, default='NULL')} AS is_state_capital_city",
        f"{first_matching_label(tier_conditions, LOWEST_TIER)} AS market_tier",
    )
