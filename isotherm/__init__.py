"""Temperature telemetry on Spark: train a model, score the sensor stream and keep a serving index current."""

__version__ = "0.1.0"
