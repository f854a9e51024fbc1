from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from airtally.config import LoadOptions
from airtally.defaults import WEEKLY_RUN
from airtally.operators import subscribers
from airtally.operators.clients import weekly_clients
from airtally.operators.extract import Load
from airtally.quality import drop_reasons
from tests import builders as make
from tests.builders import (
    NOON,
    OPEN_END_DATE,
    at,
    make_beacon,
    rows,
    stretch,
    make_tuning_event,
    values,
    warehouse,
)


def weekly(sources, **options):
    return Load.weekly(sources, WEEKLY_RUN, LoadOptions(**options))


def test_one_event_per_product_yields_one_extract_row_each(spark):
    client = ("Acme Inc", "NO-1001", "501", "H9")
    load_metadata = (100, date(2024, 1, 24), WEEKLY_RUN.load_time)
    placeholder = datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    assert rows(weekly(warehouse(spark)).rows()) == [
        (
            "555001",
            "LINEAR",
            "CLASSIC",
            *client,
            "NEWS",
            70,
            "Big Sale",
            30,
            NOON,
            -6,
            NOON,
            *load_metadata,
            0.5,
        ),
        (
            "9040",
            "STREAMING_TV",
            "Movies",
            *client,
            "Stick",
            77,
            "Teaser",
            15,
            placeholder,
            -6,
            NOON,
            *load_metadata,
            1,
        ),
    ]


def test_unmatched_tuning_events_are_dropped_and_counted_by_reason(spark):
    overrides_by_reason = {
        "unknown_subscriber": dict(sbsc_guid_key=-1, cust_key=None),
        "not_client": dict(cust_key=2, sbsc_guid_key=404),
        "no_order": dict(regn_nm="SOUTH"),
        "no_station": dict(stn_key=44),
        "no_spot": dict(spot_key=None),
        "no_airing": dict(ad_evnt_start_dt=date(2024, 1, 11)),
        "no_zone": dict(ad_evnt_key=71),
        "no_market": dict(dma_cd_key=404),
        "no_household": dict(sbsc_guid_key=404),
        "kept": dict(spot_lgth=60),
    }
    sources = warehouse(
        spark,
        tuning_events=[
            make_tuning_event(**overrides) for overrides in overrides_by_reason.values()
        ]
        * 2,
        plus={
            "ad_airings": [
                make.make_airing(),
                make.make_airing(stn_key=44),
                make.make_airing(ad_evnt_key=71, syscode=404),
            ],
            "ref_dims": [
                dict(
                    kind="station",
                    stn_key=44,
                    stn_norm_nm="OLD",
                    eff_end_dt=make.CLOSED_END_DATE,
                )
            ],
        },
    )
    assert values(weekly(sources).linear_exposures(), "spot_length") == [60]
    reason_counts_df = drop_reasons.count_linear_drop_reasons(
        sources, weekly_clients(sources)
    )
    assert rows(reason_counts_df, "reason", "row_cnt") == sorted(
        (reason, 2) for reason in overrides_by_reason
    )


def test_filtered_or_unmatched_beacons_are_dropped_and_counted_by_reason(spark):
    overrides_by_reason = {
        "not_impression": dict(evnt_nm="DefaultImpression", exclude_rec=1),
        "excluded": dict(exclude_rec=None),
        "unknown_subscriber": dict(sbsc_guid_key=None),
        "no_order": dict(cmpgn_key=404, sbsc_guid_key=404),
        "not_client": dict(cmpgn_key=41),
        "no_household": dict(sbsc_guid_key=404),
        "no_geography": dict(sbsc_guid_key=10),
        "no_section": dict(site_sctn_key=-1),
        "no_creative": dict(crtv_key=404),
        "no_site": dict(site_key=None),
        "kept": dict(evnt_dur=60),
    }
    sources = warehouse(
        spark,
        ott_events=[
            make_beacon(**overrides) for overrides in overrides_by_reason.values()
        ]
        * 2,
        plus={
            "ott_campaigns": [make.campaign(cmpgn_key=41, advtsr_key=51)],
            "ad_catalog": [make.advertiser(advtsr_key=51, advtsr_xtrn_id="1002")],
            "ad_customers": [make.customer(cust_key=2, cust_nbr="1002")],
            "subscriber_records": [make.xref(sbsc_guid_key=10, sia_id="S10")],
            "ref_dims": [dict(kind="section", site_sctn_key=-1, active_ind=1)],
        },
    )
    assert values(weekly(sources).streaming_exposures(), "spot_length") == [60]
    reason_counts_df = drop_reasons.count_ott_drop_reasons(
        sources, weekly_clients(sources)
    )
    assert rows(reason_counts_df, "reason", "row_cnt") == sorted(
        (reason, 2) for reason in overrides_by_reason
    )


def test_date_range_bounds_are_inclusive(spark):
    days = [date(2024, 1, day) for day in (7, 8, 21, 22)]
    sources = warehouse(
        spark,
        tuning_events=[
            make_tuning_event(ad_evnt_start_dt=day, spot_lgth=day.day) for day in days
        ],
        ad_airings=[make.make_airing(ad_evnt_start_dt=day) for day in days],
        ott_events=[make_beacon(evnt_utc_dt=day, evnt_dur=day.day) for day in days],
    )
    assert values(weekly(sources).rows(), "spot_length") == [8, 8, 21, 21]


def test_null_attributes_get_placeholders_but_null_offset_is_preserved(spark):
    tables = make.make_minimal_tables()
    null_attributes = dict.fromkeys(
        ["stn_norm_nm", "dma_cd", "site_nm", "parsed_dvic_nm", "spot_ttl", "crtv_nm"]
    )
    sources = warehouse(
        spark,
        tuning_events=[make_tuning_event(spot_lgth=None)],
        ad_airings=[make.make_airing(syscode=601)],
        ott_events=[make_beacon(evnt_dur=None)],
        ad_catalog=[row | null_attributes for row in tables["ad_catalog"]],
        ref_dims=[row | null_attributes for row in tables["ref_dims"]],
        plus={
            "ref_dims": [
                make.zone(syscode_key=61, syscode=601, utc_offst_num=None, inact_ind=1)
            ]
        },
    )
    columns = (
        "channel",
        "geography",
        "station",
        "spot_name",
        "spot_length",
        "spot_local_utc_offset",
    )
    assert rows(weekly(sources).rows(), *columns, "impression_contribution") == [
        ("-1", "-1", "-1", "-1", -1, -6, 1),
        ("CLASSIC", "-1", "-1", "-1", -1, None, None),
    ]


def test_linear_rows_are_deduplicated_before_customer_key_is_dropped(spark):
    sources = warehouse(
        spark,
        tuning_events=[
            stretch(0, 15),
            stretch(0, 15),
            stretch(15, 30),
            stretch(0, 45),
            stretch(0, 15, cust_key=2),
        ],
        plus={
            "ad_customers": [make.customer(cust_key=2)],
            "ad_catalog": [
                dict(kind="spot", spot_key=30, cust_key=2, spot_ttl="Big Sale")
            ],
        },
    )
    assert values(weekly(sources).linear_rows(), "impression_contribution") == [
        0.5,
        0.5,
        Decimal("1.5"),
    ]


def test_impressions_are_deduplicated_and_fan_out_when_zip_has_two_offsets(spark):
    second_zone = [
        make.zone(syscode_key=61, utc_offst_num=-5),
        dict(kind="zip_zone", zip_key=3, syscode_key=61, eff_end_dt=OPEN_END_DATE),
    ]
    beacons = [
        make_beacon(ad_evnt_key=1),
        make_beacon(ad_evnt_key=2),
        make_beacon(evnt_utc_ts=at(microseconds=1)),
    ]
    exposures_df = weekly(
        warehouse(spark, ott_events=beacons, plus={"ref_dims": second_zone})
    ).streaming_exposures()
    assert values(exposures_df, "spot_local_utc_offset") == [-6, -6, -5, -5]


@pytest.mark.parametrize(
    "unusable", [dict(inact_ind=1), dict(inact_ind=None), dict(utc_offst_num=None)]
)
def test_subscriber_geo_requires_active_zone_with_utc_offset(spark, unusable):
    dims = [
        row | unusable if row["kind"] == "zone" else row
        for row in make.make_minimal_tables()["ref_dims"]
    ]
    assert rows(subscribers.get_subscriber_geo(warehouse(spark, ref_dims=dims))) == []


def test_linear_and_streaming_resolve_households_through_different_joins(spark):
    records = [
        make.crosswalk(sbsc_guid_key=1, sia_id="S2"),
        make.crosswalk(sbsc_guid_key=-1, sia_id="S2"),
        make.xref(sbsc_guid_key=1, sia_id="S1", bgid="own"),
        make.xref(sbsc_guid_key=None, sia_id="S2", bgid=None),
        make.xref(sbsc_guid_key=1, sia_id="S2", bgid="former", curr_flg="N"),
    ]
    households_df = subscribers.get_subscriber_households(
        warehouse(spark, subscriber_records=records * 2)
    )
    assert rows(households_df) == [("LINEAR", 1, "-1"), ("STREAMING_TV", 1, "own")]


def test_load_options_override_truncation_and_spot_start_placeholder(spark):
    sources = warehouse(spark, plus={"ad_orders": [make.order(ctrc_nbr="x" * 51)]})
    assert values(weekly(sources).linear_rows(), "campaign") == ["555001", "x" * 50]
    with pytest.raises(Exception, match="campaign is longer than 50"):
        weekly(sources, fail_on_long_text=True).linear_rows().collect()
    assert values(
        weekly(sources, null_streaming_spot_start=True).streaming_rows(),
        "spot_start_ts_utc",
    ) == [None]
