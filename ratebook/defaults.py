"""Default values for job parameters."""

from datetime import datetime

SUBSCRIPTION = "sub-a"
RUN_TIME = datetime(2025, 2, 22)
CURRENCY = "USD"
