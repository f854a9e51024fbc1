"""Load parameters, fixed at the start of a run so a load that crosses midnight keeps one run date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timezone


@dataclass(frozen=True)
class RunStamp:
    """Run metadata written to every row of a load."""

    sequence: int
    run_date: date
    load_time: datetime

    def __post_init__(self) -> None:
        if self.load_time.tzinfo is None:
            raise ValueError("load_time needs a time zone")

    @classmethod
    def at(cls, sequence: int, run_date: date, utc_time: time) -> RunStamp:
        """Create a run stamp whose load time is ``utc_time`` on ``run_date``."""
        return cls(
            sequence, run_date, datetime.combine(run_date, utc_time, timezone.utc)
        )


@dataclass(frozen=True)
class DateRange:
    """Event dates from ``start`` to ``end``, inclusive."""

    start: date
    end: date


ALL_DATES = DateRange(date.min, date.max)


@dataclass(frozen=True)
class MatchRule:
    """Options for matching campaigns to orders. The defaults reproduce the current partner output."""

    # Tokenize the advertiser name like its external id, instead of looking for text ending in '&'.
    name_token_like_id: bool = False
    # Trim spaces around the customer number.
    trim_customer_number: bool = False
    # Treat '%' and '_' in a contract number as literals, and skip empty contract numbers.
    literal_contracts: bool = False


STANDARD_MATCH = MatchRule()
REPAIRED_MATCH = MatchRule(
    name_token_like_id=True, trim_customer_number=True, literal_contracts=True
)


@dataclass(frozen=True)
class LoadOptions:
    """Options that apply to every load in a deployment."""

    # Retention: a load deletes process dates at this rank or older, ranked newest first.
    history_limit: int = 5
    match_rule: MatchRule = STANDARD_MATCH
    # Fail the load on a zero-length spot, instead of leaving its contribution null.
    fail_on_zero_length: bool = False
    # Fail the load on text too long for the extract table, instead of truncating it.
    fail_on_long_text: bool = False
    # Leave the spot start of streaming-TV rows null, instead of writing the placeholder time.
    null_streaming_spot_start: bool = False

    def __post_init__(self) -> None:
        if self.history_limit < 1:
            raise ValueError("history_limit must be at least 1")


STANDARD_OPTIONS = LoadOptions()
