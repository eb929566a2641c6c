"""Default parameters for the built-in queries, matching the sample tables."""

from datetime import datetime

LEAD_SYMBOL = "zorvanium"
RETENTION = "7d"

# End of the archive and point store data, and start of the topic's backlog.
SNAPSHOT_TIME = datetime(2025, 2, 10)
# End of the landed poll data.
POLLS_END = datetime(2025, 2, 13)
# Models train on the hours before this cutoff and forecast the hours at or after it.
FORECAST_CUTOFF = datetime(2025, 2, 9)
