"""Default reporting period and run parameters for jobs."""

from datetime import date, datetime

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 2, 29)

# Replayed runs start from an initial load of all data delivered before this timestamp.
CUTOFF = datetime(2024, 2, 28)

INCREMENTAL_SCOPE = f"incr:{LAST_DAY}"
WEEKLY_SCOPE = f"daily:{LAST_DAY}"
BACKFILL_SCOPE = "range:2024-02-26:6"
STORE_SCOPE = "store:S0001"
ORG_SCOPE = "org:O001"
RELOADED_STORES = ("S0002", "S0005", "S0023", "S0999")

# Time zone used to determine the run date of scheduled runs.
SCHEDULE_ZONE = "America/Los_Angeles"

# Timestamps of the earlier runs in a replayed series.
RUN_TIMES = (datetime(2024, 2, 1), CUTOFF)

# Start time of the second-to-last run on the three-hour schedule.
PREVIOUS_RUN = datetime(2024, 2, 29, 20, 15)

# Models train on data up to and including this date and are applied to the remaining data.
LAST_TRAINING_DAY = date(2024, 2, 22)

# Tickets first loaded before this timestamp are old enough for their void status to be treated as final.
VOIDS_SETTLED_BEFORE = datetime(2024, 2, 10)
