"""Schemas and column groups for sensor readings and predictions."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The five fields of a reading, in CSV export column order.
TIME_TEXT_COLUMN = "timestamp_utc"
NUMERIC_FIELDS = ("timestamp_epoch", "temp_f", "temp_c", "device_id")
READING_FIELDS = (TIME_TEXT_COLUMN, *NUMERIC_FIELDS)

READING_SCHEMA = StructType(
    [
        StructField(TIME_TEXT_COLUMN, StringType()),
        *(StructField(name, DoubleType()) for name in NUMERIC_FIELDS),
    ]
)

# The natural key of a measurement. Resent and corrected records share the same key.
READING_KEY = ("device_id", "timestamp_epoch")
READING_KEY_SCHEMA = "device_id double, timestamp_epoch double"

# The temperature model's features, in model input order, and its label.
FEATURES = ("timestamp_epoch", "temp_f", "device_id")
LABEL = "temp_c"

# The columns of the predictions table.
PREDICTED_TEMPERATURES = ("actual_temp_c", "predicted_temp_c")
PREDICTION_FIELDS = ("timestamp", *PREDICTED_TEMPERATURES)
PREDICTION_SCHEMA = "timestamp timestamp, actual_temp_c double, predicted_temp_c double"
