"""US state lookup: two-letter codes, full names and map centroids.

The dimension is fixed (50 states and DC), so joining it by broadcast is safe at
any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# USPS code, upper-case full English name, approximate geographic centre
# (latitude, longitude) of the 50 US states and the District of Columbia.
US_STATES: list[tuple[str, str, float, float]] = [
    ("AL", "ALABAMA", 32.7895, -86.8287),
    ("AK", "ALASKA", 64.2008, -149.4937),
    ("AZ", "ARIZONA", 34.2744, -111.6602),
    ("AR", "ARKANSAS", 34.8938, -92.4426),
    ("CA", "CALIFORNIA", 36.7783, -119.7731),
    ("CO", "COLORADO", 39.1130, -105.7821),
    ("CT", "CONNECTICUT", 41.5978, -72.7273),
    ("DE", "DELAWARE", 38.9897, -75.5277),
    ("DC", "DISTRICT OF COLUMBIA", 38.9133, -77.0268),
    ("FL", "FLORIDA", 27.6648, -82.4572),
    ("GA", "GEORGIA", 32.6781, -83.7143),
    ("HI", "HAWAII", 19.8968, -155.5828),
    ("ID", "IDAHO", 44.3893, -114.6444),
    ("IL", "ILLINOIS", 40.3495, -89.3985),
    ("IN", "INDIANA", 39.8494, -86.2583),
    ("IA", "IOWA", 42.0115, -93.2151),
    ("KS", "KANSAS", 38.5266, -98.4842),
    ("KY", "KENTUCKY", 37.6681, -85.2983),
    ("LA", "LOUISIANA", 30.9843, -91.8749),
    ("ME", "MAINE", 45.2538, -69.2478),
    ("MD", "MARYLAND", 39.0639, -76.8021),
    ("MA", "MASSACHUSETTS", 42.2352, -71.5376),
    ("MI", "MICHIGAN", 43.3266, -85.6024),
    ("MN", "MINNESOTA", 45.6945, -94.6859),
    ("MS", "MISSISSIPPI", 32.7416, -89.6678),
    ("MO", "MISSOURI", 38.4561, -92.2884),
    ("MT", "MONTANA", 46.9219, -110.4544),
    ("NE", "NEBRASKA", 41.4925, -99.9018),
    ("NV", "NEVADA", 38.8026, -116.4194),
    ("NH", "NEW HAMPSHIRE", 43.4525, -71.5653),
    ("NJ", "NEW JERSEY", 40.2989, -74.5210),
    ("NM", "NEW MEXICO", 34.5199, -106.2485),
    ("NY", "NEW YORK", 42.1657, -74.9481),
    ("NC", "NORTH CAROLINA", 35.6301, -79.3877),
    ("ND", "NORTH DAKOTA", 47.5289, -101.0020),
    ("OH", "OHIO", 40.3887, -82.7649),
    ("OK", "OKLAHOMA", 35.5653, -97.5085),
    ("OR", "OREGON", 43.8041, -122.0709),
    ("PA", "PENNSYLVANIA", 41.2033, -77.2098),
    ("RI", "RHODE ISLAND", 41.6809, -71.5118),
    ("SC", "SOUTH CAROLINA", 33.8569, -80.9066),
    ("SD", "SOUTH DAKOTA", 44.2998, -99.9018),
    ("TN", "TENNESSEE", 35.7478, -86.7816),
    ("TX", "TEXAS", 31.0545, -99.9018),
    ("UT", "UTAH", 40.1500, -111.8926),
    ("VT", "VERMONT", 44.0459, -72.7317),
    ("VA", "VIRGINIA", 37.7693, -78.1694),
    ("WA", "WASHINGTON", 47.4009, -121.4944),
    ("WV", "WEST VIRGINIA", 38.4752, -80.9696),
    ("WI", "WISCONSIN", 44.2619, -89.6165),
    ("WY", "WYOMING", 42.7557, -107.3025),
]

# States drawn apart from the contiguous map.
NON_CONTIGUOUS = ("AK", "HI")

STATE_DIM_SCHEMA = "code string, name string, lat double, lng double"


def state_dim(spark: SparkSession) -> DataFrame:
    """The state dimension as a small DataFrame (code, name, lat, lng)."""
    return spark.createDataFrame(US_STATES, STATE_DIM_SCHEMA)


def normalized_state(raw: Column | str) -> Column:
    """upper(trim(raw)) if it is a state code, else the code of that full name.

    Written as a literal CASE expression over the fixed 51-entry table, so it
    needs no join and stays inside generated code.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    s = F.upper(F.trim(raw))
    codes = [code for code, _, _, _ in US_STATES]
    expr = F.when(s.isin(codes), s)
    for code, name, _, _ in US_STATES:
        expr = expr.when(s == F.lit(name), F.lit(code))
    return expr


def state_centroids(spark: SparkSession) -> DataFrame:
    """(state, lat, lng) for a broadcast join; 51 rows."""
    return F.broadcast(state_dim(spark).select(F.col("code").alias("state"), "lat", "lng"))
