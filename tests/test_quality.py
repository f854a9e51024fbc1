"""Unit tests for the data quality checks, using small inputs and hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

from airtally.defaults import WEEKLY_RUN
from airtally.operators.extract import Load
from airtally.operators.products import EXPOSURE_COLUMNS
from airtally.operators.subscribers import get_subscriber_households
from airtally.quality import (
    arrivals,
    client_lists,
    dimensions,
    identity,
    loads,
    matching,
)
from tests import builders as make
from tests.builders import at, make_exposure, rows, seen, source, warehouse


def test_audit_reports_zero_clients_and_omits_missing_window(spark):
    sources = warehouse(
        spark,
        crm_records=[],
        plus={"exposure_history": [make_exposure(process_dt=None)]},
    )
    assert rows(
        loads.audit_weekly_load(sources, sources.history, date(2030, 1, 1), 1)
    ) == [
        ("client_rows", "0"),
        ("expiring_date", None),
        ("expiring_date", "2024-01-17"),
    ]


def test_volume_drift_is_flagged_only_below_half_or_above_double(spark):
    row_counts = {
        "double": (1, 2),
        "fell": (3, 1),
        "gone": (1, 0),
        "half": (2, 1),
        "new": (0, 1),
        "rose": (1, 3),
    }
    history = [make_exposure(client_id="ancient", ld_seq_nbr=1)] + [
        make_exposure(client_id=client, ld_seq_nbr=load_seq)
        for client, counts in row_counts.items()
        for load_seq, count in zip((5, 9), counts)
        for _ in range(count)
    ]
    drift = loads.detect_volume_drift(source(spark, "exposure_history", history))
    assert [row[-1] for row in rows(drift)] == [
        "steady",
        "fell",
        "gone",
        "steady",
        "new",
        "rose",
    ]


def test_single_load_is_reported_as_new_with_no_overlap(spark):
    history = source(
        spark, "exposure_history", [make_exposure(), make_exposure(ld_seq_nbr=None)]
    )
    assert rows(loads.detect_volume_drift(history)) == [
        ("A", "LINEAR", 0, 1, None, "new")
    ]
    assert rows(loads.diff_overlapping_loads(history)) == []


def test_load_diff_compares_only_overlapping_dates(spark):
    old_load = {1: Decimal(1), 2: Decimal(1), 3: None, 4: None}
    new_load = {2: None, 3: None, 4: Decimal(0), 5: None}
    history = [
        seen(at(days=1), ld_seq_nbr=2),
        seen(None, ld_seq_nbr=1),
        seen(None, ld_seq_nbr=2, spot_id=9),
    ] + [
        make_exposure(
            ld_seq_nbr=load_seq, spot_id=spot, impression_contribution=contribution
        )
        for load_seq, load in ((1, old_load), (2, new_load))
        for spot, contribution in load.items()
    ]
    delta = loads.diff_overlapping_loads(source(spark, "exposure_history", history))
    assert rows(delta, "spot_id", "change") == [
        (1, "removed"),
        (2, "changed"),
        (4, "changed"),
        (5, "added"),
    ]


def test_arrival_lag_uses_first_arrival_of_duplicate_events(spark):
    events = [
        make.make_tuning_event(rcvd_ts=at(days=3)),
        make.make_tuning_event(rcvd_ts=at(hours=12)),
        make.make_tuning_event(ad_evnt_start_dt=None),
    ]
    events += [make.make_tuning_event(stn_key=None, rcvd_ts=at(days=-1))] * 2
    lags = arrivals.compute_arrival_lags(
        warehouse(spark, tuning_events=events, ad_airings=[], ott_events=[])
    )
    assert rows(lags) == [("tuning_events", -1, 1, 0.5), ("tuning_events", 1, 1, 1.0)]


def test_schedule_coverage_classifies_events_by_load_cutoff(spark):
    first_load_time = WEEKLY_RUN.load_time - timedelta(days=7)
    arrival_times = [
        first_load_time,
        first_load_time + timedelta(seconds=1),
        WEEKLY_RUN.load_time,
        at(days=15),
    ]
    events = [
        make.make_tuning_event(ad_evnt_key=key, rcvd_ts=ts)
        for key, ts in enumerate(arrival_times)
    ]
    sources = warehouse(
        spark,
        tuning_events=events,
        ad_airings=[],
        ott_events=[make.make_beacon(evnt_utc_dt=make.CLOSED_END_DATE)],
    )
    assert rows(arrivals.compute_schedule_coverage(sources, WEEKLY_RUN)) == [
        ("ott_events", make.CLOSED_END_DATE, 0, 0, 1),
        ("tuning_events", make.EVENT_DAY, 1, 2, 1),
    ]


def test_customer_number_status_reports_first_failed_check(spark):
    master_overrides = {
        "client": {},
        "no_open_master": dict(eff_end_dt=None),
        "no_region_code": dict(src_cd=None),
        "other_region": dict(src_regn_nm="SOUTH"),
    }
    sources = warehouse(
        spark,
        ad_customers=[make.customer(cust_nbr=number) for number in master_overrides],
        customer_master=[
            make.master(cust_nbr=number, **overrides)
            for number, overrides in master_overrides.items()
        ],
        crm_records=[
            dict(kind="request", cust_nbr=number)
            for number in [None, " client", *master_overrides, *master_overrides]
        ],
    )
    statuses = client_lists.classify_customer_numbers(sources, sources.requests)
    assert rows(statuses) == [
        (None, "no_customer"),
        (" client", "padded"),
        *zip(master_overrides, master_overrides),
    ]


def test_campaign_match_status_reports_first_failed_check(spark):
    campaign_overrides = {
        "matched": {},
        "no_advertiser": dict(advtsr_key=None, cmpgn_end_ts=None),
        "bad_dates": dict(cmpgn_start_ts=None),
        "no_customer": dict(advtsr_key=51),
        "no_contract": dict(cmpgn_nbr="TBD"),
        "ambiguous": dict(cmpgn_nm="also 777"),
    }
    sources = warehouse(
        spark,
        ott_campaigns=[
            make.campaign(cmpgn_key=40 + n, **overrides)
            for n, overrides in enumerate(campaign_overrides.values())
        ],
        plus={
            "ad_catalog": [make.advertiser(advtsr_key=51, advtsr_xtrn_id=None)],
            "ad_customers": [make.customer(cust_key=2, regn_nm="SOUTH")],
            "ad_orders": [make.order(regn_nm="SOUTH", ctrc_nbr="777")],
        },
    )
    _, statuses, customers, impressions = zip(
        *rows(matching.classify_campaign_matches(sources))
    )
    assert (statuses, customers, impressions) == (
        tuple(campaign_overrides),
        (1, 0, 0, 0, 0, 2),
        (1, 0, 0, 0, 0, 0),
    )


def test_name_suggestions_rank_by_edit_distance_then_customer_key(spark):
    advertiser_names = ["ACME Dental - 99", "xcme dentl", "Acme Dentistry", "123", "Bo"]
    customer_names = {
        7: "Acme Dental",
        5: "acme, dental!",
        3: "Acme Rental",
        2: "42",
        1: None,
    }
    sources = warehouse(
        spark,
        ad_catalog=[
            make.advertiser(advtsr_key=n, advtsr_xtrn_id=None, advtsr_nm=name)
            for n, name in enumerate(advertiser_names)
        ],
        ad_customers=[
            make.customer(cust_key=key, cust_nm=name)
            for key, name in customer_names.items()
        ],
    )
    suggestions = matching.suggest_customers_by_name(
        sources.advertisers, sources.customers
    )
    assert [row[2:] for row in rows(suggestions)] == [
        (5, 0),
        (5, 2),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_as_of_zip_uses_latest_version_effective_on_event_date(spark):
    def make_address_version(zip_key, start_day, end_date):
        return make.address(
            zip_key=zip_key, eff_start_dt=date(2024, 1, start_day), eff_end_dt=end_date
        )

    sources = warehouse(
        spark,
        ott_events=[
            make.make_beacon(evnt_utc_dt=date(2024, 1, day)) for day in (1, 2, 9, 10)
        ],
        subscriber_records=[
            make_address_version(5, 2, date(2024, 1, 10)),
            make_address_version(4, 10, make.OPEN_END_DATE),
            make_address_version(None, 11, make.OPEN_END_DATE),
        ],
    )
    zips = dimensions.compare_as_of_and_current_zip(sources.beacons, sources.addresses)
    assert [row[3:] for row in rows(zips)] == [
        (None, 4, None),
        (5, 4, True),
        (5, 4, True),
        (4, 4, False),
    ]


def test_household_conflicts_compare_linear_and_streaming_sets(spark):
    households_by_subscriber = {
        1: ("a", "a"),
        2: ("a", ""),
        3: ("", "a"),
        4: ("a", "b"),
        5: ("ab", "b"),
    }
    records = []
    for key, (linear_bgids, streaming_bgids) in households_by_subscriber.items():
        records += [make.crosswalk(sbsc_guid_key=key, sia_id=f"S{key}")]
        records += [
            make.xref(sbsc_guid_key=None, sia_id=f"S{key}", bgid=bgid)
            for bgid in linear_bgids
        ]
        records += [
            make.xref(sbsc_guid_key=key, sia_id=None, bgid=bgid)
            for bgid in [*streaming_bgids, None]
        ]
    conflicts = identity.find_household_conflicts(
        get_subscriber_households(warehouse(spark, subscriber_records=records))
    )
    assert rows(conflicts, "sbsc_guid_key", "conflict") == [
        (2, "linear_only"),
        (3, "streaming_only"),
        (4, "disjoint"),
        (5, "partial"),
    ]


def test_identity_clusters_ignore_placeholders_but_link_other_ids_in_same_row(spark):
    records = [
        make.crosswalk(sbsc_guid_key=10, sia_id="S"),
        make.xref(sbsc_guid_key=-1, sia_id="S", bgid="H", curr_flg="N"),
        make.xref(sbsc_guid_key=9, sia_id=None, bgid="H"),
        make.xref(sbsc_guid_key=3, sia_id="H", bgid="-1"),
        make.xref(sbsc_guid_key=4, sia_id="3", bgid="-1"),
        make.crosswalk(sbsc_guid_key=-1, sia_id="3"),
    ]
    sources = warehouse(spark, subscriber_records=records)
    clusters = identity.build_identity_clusters(sources.crosswalk, sources.xref)
    assert rows(clusters) == [(3, 3, 1, 0), (4, 4, 1, 0), (9, 9, 2, 1), (10, 9, 2, 1)]


def test_current_row_counts_use_dimension_specific_indicator(spark):
    extra_records = {
        "customer_master": [
            make.master(cust_nbr=" 1001 "),
            make.master(eff_end_dt=None),
            make.master(cust_nbr=None),
        ],
        "subscriber_records": [
            make.address(eff_end_dt=make.CLOSED_END_DATE),
            make.address(sbsc_guid_key=-1, eff_end_dt=make.CLOSED_END_DATE),
            make.xref(curr_flg="y"),
            make.xref(sia_id=None),
        ],
        "ref_dims": [
            make.zone(inact_ind=1),
            dict(kind="section", site_sctn_key=8, eff_end_dt=make.OPEN_END_DATE),
        ],
    }
    assert rows(
        dimensions.count_current_rows(warehouse(spark, plus=extra_records))
    ) == [
        ("address", "-1", 1, 0),
        ("address", "9", 2, 1),
        ("master", "NORTH:1001", 3, 2),
        ("section", "8", 2, 1),
        ("station", "4", 1, 1),
        ("xref", "S9", 2, 1),
        ("zip_market", "3", 1, 1),
        ("zip_zone", "3", 1, 1),
        ("zone", "600", 2, 2),
    ]


def test_column_profile_distinguishes_nulls_placeholders_and_empty_strings(spark):
    history = [
        make_exposure(campaign=name, spot_id=-1)
        for name in (None, "-1", "-1", "", "a", "A", "a ")
    ]
    profile = rows(
        loads.profile_columns(
            source(
                spark, "exposure_history", [*history, make_exposure(ld_seq_nbr=None)]
            )
        )
    )
    assert len(profile) == 20
    assert (1, "LINEAR", "campaign", 7, 1, 2, 1, 5) in profile
    assert (1, "LINEAR", "spot_id", 7, 0, 7, 0, 1) in profile
    assert (None, "LINEAR", "bgid", 1, 0, 0, 0, 1) in profile


def test_conversion_losses_report_truncated_names_and_altered_creative_ids(spark):
    long_name_station = dict(
        kind="station", stn_key=4, stn_norm_nm="N" * 51, eff_end_dt=make.OPEN_END_DATE
    )
    non_numeric_creative = dict(
        kind="creative", crtv_key=60, crtv_id="7a", crtv_nm="Teaser"
    )
    sources = warehouse(
        spark,
        plus={"ref_dims": [long_name_station], "ad_catalog": [non_numeric_creative]},
    )
    assert rows(loads.find_conversion_losses(Load.weekly(sources, WEEKLY_RUN))) == [
        ("LINEAR", "station", "N" * 51, "N" * 50, 1),
        ("STREAMING_TV", "spot_id", "0077", "77", 1),
        ("STREAMING_TV", "spot_id", "7a", None, 1),
    ]


def test_zip_with_three_utc_offsets_causes_threefold_fanout(spark):
    def make_view(bgid, utc_offset, client="A"):
        return make_exposure(
            bgid=bgid, spot_local_utc_offset=utc_offset, client_id=client, campaign=None
        )

    views = [
        make_view("H1", -5),
        make_view("H1", -6),
        make_view("H1", -7),
        make_view("H2", -6),
        make_view("H2", -6, None),
    ]
    exposures = source(spark, "exposure_history", views).select(*EXPOSURE_COLUMNS)
    assert rows(dimensions.compute_fanout_inflation(exposures)) == [
        (None, 1, 1, 0, 1, 1.0),
        ("A", 4, 2, 1, 3, 2.0),
    ]


def test_account_families_link_transitively_and_propagate_tag(spark):
    account_links = [
        ("A1", " 1002 "),
        ("A2", "1002"),
        ("A2", "0999"),
        ("A2", "0999"),
        ("1001", "2000"),
        ("A2", " "),
    ]
    ineligible_records = [
        make.traffic(trfc_id="2000", current_flg="N"),
        make.traffic(trfc_id="2000", trfc_typ="Agency"),
    ]
    extra_records = [
        make.traffic(acct_id=account, trfc_id=number)
        for account, number in account_links
    ] + ineligible_records
    assert rows(
        identity.build_account_families(
            warehouse(spark, plus={"crm_records": extra_records})
        )
    ) == [
        ("0999", "0999", 3, 2, False, True),
        ("1001", "0999", 3, 2, True, True),
        ("1002", "0999", 3, 2, True, True),
        ("2000", "2000", 1, 1, False, False),
    ]


def test_corrected_rule_matches_padded_numbers_and_drops_wildcard_matches(spark):
    customers = [
        make.customer(cust_key=2, cust_nbr=" 1001"),
        make.customer(cust_key=3, cust_id=13),
    ]
    name_only_advertiser = make.advertiser(
        advtsr_key=51, advtsr_xtrn_id=None, advtsr_nm="Acme_1001"
    )
    extra_records = {
        "ad_customers": customers,
        "ad_orders": [make.order(cust_id=13, ctrc_nbr="555_01")],
        "ad_catalog": [name_only_advertiser],
        "ott_campaigns": [make.campaign(cmpgn_key=41, advtsr_key=51)],
    }
    assert rows(
        matching.compare_matching_rules(warehouse(spark, plus=extra_records))
    ) == [
        (40, 1, "same"),
        (40, 2, "gained"),
        (40, 3, "lost"),
        (41, 1, "gained"),
        (41, 2, "gained"),
    ]
