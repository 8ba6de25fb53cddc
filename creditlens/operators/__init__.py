"""Table jobs built from DataFrame operations: calibration, history, metrics, text and reports."""
