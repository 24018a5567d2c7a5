"""Object detection on image DataFrames using a caller-supplied model."""
