"""skyvane: windowed analytics of device telemetry on Spark."""
