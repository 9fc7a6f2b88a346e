"""Row validity filters. Each preserves duplicates and is pushed down to the scan as a range predicate."""

from pyspark.sql import DataFrame

from isotherm.functions.numbers import is_finite
from isotherm.functions.times import is_plausible_epoch
from isotherm.schema import NUMERIC_FIELDS, PREDICTED_TEMPERATURES


def filter_finite_readings(readings: DataFrame) -> DataFrame:
    """Keep readings whose four numeric fields are finite, as fitting requires. Epoch plausibility is not checked."""
    return readings.filter(is_finite(*NUMERIC_FIELDS))


def filter_valid_epochs(readings: DataFrame, *finite_cols: str) -> DataFrame:
    """Keep readings with a plausible epoch and finite values in `finite_cols`."""
    valid_epoch_df = readings.filter(is_plausible_epoch("timestamp_epoch"))
    return (
        valid_epoch_df.filter(is_finite(*finite_cols))
        if finite_cols
        else valid_epoch_df
    )


def filter_temperature_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a plausible epoch and finite `device_id` and `temp_c`."""
    return filter_valid_epochs(readings, "device_id", "temp_c")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with four finite numeric fields and a plausible epoch, as used for model comparison."""
    return filter_valid_epochs(readings, "device_id", "temp_c", "temp_f")


def filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions whose actual and predicted temperatures are both finite."""
    return predictions.filter(is_finite(*PREDICTED_TEMPERATURES))
