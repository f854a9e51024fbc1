from datetime import date

import pytest

from airtally.config import REPAIRED_MATCH, DateRange
from airtally.operators import advertisers, calendar, campaigns, clients
from airtally.sources.client_file import export_requests, read_client_file
from tests import builders as make
from tests.builders import at, make_df, rows, source, values, warehouse


def test_attributed_accounts_require_open_version_current_traffic_and_active_tag(spark):
    cases = {
        "plain": ({}, {}, {}),
        "slashes": ({"eff_end_dt": "2099/12/31"}, {}, {}),
        "tag far in": ({}, {}, {"opp_desc": "x" * 20_000 + "#siteattribution!"}),
        "closed": ({"eff_end_dt": "2020-01-01"}, {}, {}),
        "unused": ({"use_flg": None}, {}, {}),
        "agency": ({}, {"trfc_typ": "Agency"}, {}),
        "lower case flag": ({}, {"current_flg": "y"}, {}),
        "deleted": ({}, {}, {"src_del_flg": 1}),
        "other tag": ({}, {}, {"opp_desc": "#Site Attribution"}),
    }
    records = [
        build(acct_id=name, **overrides)
        for name, case_overrides in cases.items()
        for build, overrides in zip(
            (make.account, make.traffic, make.opportunity), case_overrides
        )
    ]
    accounts_df = clients.get_attributed_accounts(
        warehouse(spark, crm_records=records * 2)
    )
    assert values(accounts_df, "acct_id") == ["plain", "slashes", "tag far in"]


def test_client_list_trims_numbers_normalizes_region_and_truncates_id(spark):
    customer_numbers = ["123456789012", "7", "8", "9"]
    sources = warehouse(
        spark,
        ad_customers=[
            make.customer(cust_key=1, cust_nbr=" 123456789012", regn_nm="STLOUIS"),
            make.customer(cust_key=2, cust_nbr="7\t"),
            make.customer(cust_key=3, cust_nbr="8"),
            make.customer(cust_key=4, cust_nbr="9"),
        ],
        customer_master=[
            make.master(
                cust_nbr="123456789012 ", src_regn_nm="SAINTLOUIS", src_cd="SL"
            ),
            make.master(cust_nbr="7"),
            make.master(cust_nbr="8", eff_end_dt=make.CLOSED_END_DATE),
            make.master(cust_nbr="9", src_cd=None),
        ],
    )
    assert rows(
        clients.build_client_list(
            sources, make_df(spark, "cust_nbr string", zip(customer_numbers))
        )
    ) == [
        (1, "Acme Inc", "123456789012", "SAINTLOUIS", "SL-1234567890"),
        (4, "Acme Inc", "9", "NORTH", None),
    ]


def test_client_list_keeps_duplicates_and_weekly_clients_counts_them(spark):
    second_account = [
        build(acct_id="A2") for build in (make.account, make.traffic, make.opportunity)
    ]
    sources = warehouse(
        spark, plus={"crm_records": second_account, "customer_master": [make.master()]}
    )
    assert (
        clients.build_client_list(
            sources, clients.get_tagged_customer_numbers(sources)
        ).count()
        == 4
    )
    assert rows(clients.weekly_clients(sources)) == [(1, "Acme Inc", "NO-1001", 4)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_client_file_entries_are_read_as_written(spark, tmp_path, line_end):
    path = tmp_path / "clients.txt"
    path.write_bytes(
        line_end.join(["1001", " 1002 ", "", '"10,03"', "1001", "#4"]).encode()
    )
    assert values(read_client_file(spark, str(path)), "cust_nbr") == [
        " 1002 ",
        "#4",
        "10,03",
        "1001",
        "1001",
    ]


def test_exported_requests_round_trip(spark):
    customer_numbers = ["", "0\r\n1", " 1 ", "2\t", '3"', "4,5", "6\n7", "8\r"]
    requests = [
        dict(kind="request", cust_nbr=number) for number in [*customer_numbers, None]
    ]
    path = export_requests(warehouse(spark, crm_records=requests))
    assert values(read_client_file(spark, path), "cust_nbr") == sorted(customer_numbers)


def test_weekly_range_covers_previous_two_full_weeks(spark):
    calendar_df = warehouse(spark).calendar
    for run_date in (date(2024, 1, 22), date(2024, 1, 28)):
        assert calendar.get_weekly_date_range(calendar_df, run_date) == DateRange(
            date(2024, 1, 8), date(2024, 1, 21)
        )
    assert calendar.get_weekly_date_range(calendar_df, date(2023, 12, 20)) is None
    assert calendar.get_weekly_date_range(calendar_df, date(2030, 1, 1)) is None


def test_conflicting_calendar_rows_raise_error(spark):
    conflicting_day = make.make_calendar_day(
        date(2024, 1, 20), clndr_week_start_dt=date(2024, 1, 14)
    )
    with pytest.raises(calendar.AmbiguousCalendarError):
        calendar.get_weekly_date_range(
            warehouse(spark, plus={"ref_dims": [conflicting_day]}).calendar,
            date(2024, 1, 24),
        )


def test_advertiser_match_prefers_customer_number_from_external_id(spark):
    sources = warehouse(
        spark,
        ad_catalog=[
            make.advertiser(advtsr_key=1, advtsr_nm="Acme-2&"),
            make.advertiser(
                advtsr_key=2, advtsr_xtrn_id="unknown", advtsr_nm="Acme-2&"
            ),
            make.advertiser(advtsr_key=3, advtsr_xtrn_id=None, advtsr_nm=None),
        ],
    )
    customer_numbers = [" 1001", "1001", "2&", None]
    customers = source(
        spark,
        "ad_customers",
        [make.customer(cust_nbr=number) for number in customer_numbers],
    )
    resolved_df = advertisers.match_advertisers_to_customers(
        sources.advertisers, customers
    )
    assert rows(resolved_df, "advtsr_key", "cust_nbr") == [
        (1, "1001"),
        (2, "2&"),
        (3, None),
    ]


def test_contract_numbers_match_by_substring_with_wildcards(spark):
    contracts = [
        "555001",
        "Spring",
        "55_001",
        "5%1",
        "",
        "spring",
        "555002",
        "555\\001",
        None,
    ]
    sources = warehouse(
        spark, ad_orders=[make.order(ctrc_nbr=number) for number in contracts * 2]
    )
    assert values(campaigns.match_campaigns_to_orders(sources), "ctrc_nbr") == [
        "",
        "5%1",
        "555001",
        "55_001",
        "Spring",
    ]
    assert values(
        campaigns.match_campaigns_to_orders(sources, REPAIRED_MATCH), "ctrc_nbr"
    ) == ["555001", "Spring"]


def test_campaigns_ending_before_utc_start_date_are_excluded_as_cancelled(spark):
    end_times = {1: at(hours=-12), 2: at(hours=-12, seconds=-1), 3: None}
    campaign_rows = [
        make.campaign(cmpgn_key=key, cmpgn_start_ts=at(), cmpgn_end_ts=end)
        for key, end in end_times.items()
    ]
    assert values(
        campaigns.match_campaigns_to_orders(
            warehouse(spark, ott_campaigns=campaign_rows)
        ),
        "cmpgn_key",
    ) == [1]


@pytest.mark.parametrize(
    "quirk",
    [
        {"ad_customers": [make.customer(cust_nbr="1001 ")]},
        {"ad_catalog": [make.advertiser(advtsr_xtrn_id=None, advtsr_nm="Acme - 1001")]},
    ],
)
def test_repaired_rule_finds_matches_missed_by_standard_rule(spark, quirk):
    sources = warehouse(spark, **quirk)
    assert rows(campaigns.campaign_customers(sources)) == []
    assert rows(campaigns.campaign_customers(sources, REPAIRED_MATCH)) == [
        (40, 9040, 1)
    ]
