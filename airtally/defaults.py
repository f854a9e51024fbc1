"""Default parameters for the named queries. Scheduled jobs get their parameters from the caller."""

from datetime import date, datetime, time, timezone

from airtally.config import STANDARD_OPTIONS, DateRange, RunStamp

RUN_DATE = date(2024, 1, 24)
HISTORY_LIMIT = STANDARD_OPTIONS.history_limit

WEEKLY_RUN = RunStamp.at(100, RUN_DATE, time(6))
WEEKLY_RERUN = RunStamp.at(100, RUN_DATE, time(18))
MISSED_WEEKLY_RUNS = (
    RunStamp.at(100, date(2024, 1, 10), time(6)),
    RunStamp.at(101, date(2024, 1, 17), time(6)),
    RunStamp.at(102, date(2024, 1, 24), time(6)),
)

ON_DEMAND_RUN = RunStamp.at(101, RUN_DATE, time(15))
ON_DEMAND_RELOAD = RunStamp.at(97, RUN_DATE, time(15))
ON_DEMAND_DATES = DateRange(date(2024, 1, 3), date(2024, 1, 23))
ON_DEMAND_DELIVERY_DATES = DateRange(date(2024, 1, 1), date(2024, 1, 14))

ROLLBACK_SEQUENCE = 99
REDELIVERY_SEQUENCE = 96

LIFT_AD_DATES = DateRange(date(2023, 12, 4), date(2023, 12, 17))
LIFT_OUTCOME_DATES = DateRange(date(2023, 12, 18), date(2023, 12, 24))

# Training cutoff: models train on data before this timestamp and score the rest.
TRAINING_END = datetime(2024, 1, 22, tzinfo=timezone.utc)
