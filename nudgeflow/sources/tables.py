"""Table names, schemas and readers for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TELEMETRY = StructType(
    [
        StructField("reading_id", LongType()),
        StructField("user_id", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("scroll_speed", DoubleType()),
        StructField("swipe_count", DoubleType()),
        StructField("touches_per_minute", DoubleType()),
        StructField("session_duration", DoubleType()),
        StructField("screen_on_off", IntegerType()),
        StructField("active_app", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

PREFERENCE = StructType([StructField("name", StringType()), StructField("value", StringType())])

USER_PROFILES = StructType(
    [
        StructField("user_id", LongType()),
        StructField("age", DoubleType()),
        StructField("preferences", ArrayType(PREFERENCE)),
        StructField("updated_at", TimestampNTZType()),
    ]
)

# The interaction log's documented five columns, in order.
INTERACTIONS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("nudge_type", StringType()),
        StructField("action_taken", StringType()),
        StructField("feedback", StringType()),
    ]
)

# The reward log's documented three columns, in order.
REWARDS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("reward_amount", DoubleType()),
        StructField("timestamp", TimestampNTZType()),
    ]
)

POLICY_SETTINGS = StructType(
    [
        StructField("policy_id", LongType()),
        StructField("n_states", IntegerType()),
        StructField("n_actions", IntegerType()),
        StructField("alpha", DoubleType()),
        StructField("gamma", DoubleType()),
        StructField("epsilon", DoubleType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

POLICY_TRANSITIONS = StructType(
    [
        StructField("policy_id", LongType()),
        StructField("seq", LongType()),
        StructField("state", IntegerType()),
        StructField("action", IntegerType()),
        StructField("reward", DoubleType()),
        StructField("next_state", IntegerType()),
        StructField("logged_at", TimestampNTZType()),
    ]
)

Q_TABLE = StructType(
    [
        StructField("policy_id", LongType()),
        StructField("state", IntegerType()),
        StructField("action", IntegerType()),
        StructField("q", DoubleType()),
    ]
)

WINDOWS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("window_id", LongType()),
        StructField("start_row", LongType()),
        StructField("tensor", ArrayType(ArrayType(FloatType()))),
        StructField("channels", ArrayType(StringType())),
        StructField("label", LongType()),
    ]
)

FEATURE_NAMES = [
    "avg_scroll_speed",
    "burst_scrolls",
    "swipe_intensity",
    "touch_variation",
    "engagement_spike",
    "compulsive_score",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def check_schema(df: DataFrame, expected: StructType, what: str) -> DataFrame:
    """Fail unless ``df`` has every expected column with the expected type.

    Extra columns are allowed; the result keeps the expected columns in the
    expected order.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])
