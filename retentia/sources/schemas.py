"""Declared schemas of the raw and derived tables.

Raw tables are matched to these schemas by column name (case-insensitive), so
a landed file may order or case its columns freely.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("user_id", LongType()),
    ("signup_date", TimestampNTZType()),
    ("region", StringType()),
    ("plan_at_signup", StringType()),
    ("acq_channel", StringType()),
)

USER_EVENTS = _schema(
    ("event_id", LongType()),
    ("user_id", LongType()),
    ("event_time", TimestampNTZType()),
    ("channel", StringType()),
    ("event_type", StringType()),
    ("event_value", DoubleType()),
    ("ingested_at", TimestampNTZType()),
)

PURCHASES = _schema(
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("order_time", TimestampNTZType()),
    ("order_amount", DoubleType()),
)

EXPOSURES = _schema(
    ("user_id", LongType()),
    ("campaign_time", TimestampNTZType()),
    ("promo_type", StringType()),
    ("treatment", IntegerType()),
)

CHURN_FLAGS = _schema(
    ("user_id", LongType()),
    ("is_churn", IntegerType()),
)

WHATIF_RATES = _schema(("rate", DoubleType()))

RAW_TABLES: dict[str, StructType] = {
    "users": USERS,
    "user_events": USER_EVENTS,
    "purchases": PURCHASES,
    "exposures": EXPOSURES,
    "churn_flags": CHURN_FLAGS,
}

ALL_SOURCE_TABLES: dict[str, StructType] = {**RAW_TABLES, "whatif_rates": WHATIF_RATES}

DIM_USERS = _schema(
    ("user_id", LongType()),
    ("signup_date", DateType()),
    ("region", StringType()),
    ("plan_at_signup", StringType()),
    ("acq_channel", StringType()),
)

# The 13 numeric snapshot features, in model order.
NUMERIC_FEATURES = [
    "v30", "s30", "atc30", "co30", "ren30", "sup30", "eng30", "rev90",
    "days_since_order", "tenure_days", "inactivity_days",
    "campaign_exposures", "discount_hits",
]

CATEGORICAL_FEATURES = ["region", "plan_at_signup", "acq_channel"]

# Uplift covariates: the churn features without campaign_exposures, which
# defines the treatment.
UPLIFT_NUMERIC_FEATURES = [c for c in NUMERIC_FEATURES if c != "campaign_exposures"]

SNAPSHOT = StructType(
    DIM_USERS.fields
    + [StructField(c, LongType(), True) for c in ["v30", "s30", "atc30", "co30", "ren30", "sup30"]]
    + [StructField("eng30", DoubleType(), True), StructField("rev90", DoubleType(), True)]
    + [
        StructField(c, LongType(), True)
        for c in ["days_since_order", "tenure_days", "inactivity_days", "campaign_exposures", "discount_hits"]
    ]
)

PREDICTIONS = _schema(
    ("user_id", LongType()),
    ("churn_proba", DoubleType()),
    ("risk_bucket", StringType()),
)

FEATURE_MATRIX = _schema(
    ("user_id", LongType()),
    ("features", ArrayType(DoubleType())),
    ("names", ArrayType(StringType())),
)
