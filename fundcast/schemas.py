"""Schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Columns of the raw export, in file order.
RAW_COLUMNS = (
    "project_id",
    "name",
    "description",
    "keywords",
    "goal",
    "disable_communication",
    "country",
    "currency",
    "deadline",
    "state_changed_at",
    "created_at",
    "launched_at",
    "backers_count",
    "final_status",
)

# Columns that hold integers; timestamps are in epoch seconds.
NUMBER_COLUMNS = (
    "goal",
    "deadline",
    "state_changed_at",
    "created_at",
    "launched_at",
    "backers_count",
    "final_status",
)

# Columns that are only available after a campaign has ended.
POST_OUTCOME_COLUMNS = ("state_changed_at", "backers_count", "final_status")

# Non-text feature columns of the prepared table, in feature vector order.
NUMERIC_FEATURES = ("days_campaign", "hours_prep", "goal")
CATEGORY_FEATURES = ("country2", "currency2")

RAW = build_schema(**dict.fromkeys(RAW_COLUMNS, STRING))
PENDING = StructType([field for field in RAW if field.name not in POST_OUTCOME_COLUMNS])
UPDATE_METADATA = build_schema(update_id=BIGINT, exported_at=TIMESTAMP)
UPDATES = StructType(UPDATE_METADATA.fields + RAW.fields)
EXPORT_LINES = build_schema(file_id=BIGINT, line_no=BIGINT, line=STRING)
PREPARED = build_schema(
    project_id=STRING,
    goal=INT,
    final_status=INT,
    country2=STRING,
    currency2=STRING,
    days_campaign=DOUBLE,
    hours_prep=DOUBLE,
    text=STRING,
)
SCORES = build_schema(
    score_id=BIGINT,
    model_id=BIGINT,
    project_id=STRING,
    scored_at=TIMESTAMP,
    country2=STRING,
    probability=DOUBLE,
    final_status=INT,
)
PREDICTIONS = build_schema(project_id=STRING, probability=DOUBLE, prediction=INT)
MODEL_RUNS = build_schema(
    model_id=BIGINT, stage=STRING, reg_param=DOUBLE, vocab_size=INT
)
MODEL_WEIGHTS = build_schema(kind=STRING, feature=STRING, idf=DOUBLE, weight=DOUBLE)
STOP_WORDS = build_schema(word=STRING)

# Tables in a data directory, each stored as <name>.parquet.
TABLES = {
    "campaigns_raw": RAW,
    "campaigns_pending": PENDING,
    "campaigns_prepared": PREPARED,
    "campaign_updates": UPDATES,
    "campaign_scores": SCORES,
    "export_lines": EXPORT_LINES,
    "model_runs": MODEL_RUNS,
    "model_weights": MODEL_WEIGHTS,
    "stop_words": STOP_WORDS,
}
