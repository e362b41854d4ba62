"""Listing jobs against their SQL statements on the test tables."""

from __future__ import annotations

import os

import pytest

from baldosa.plans import listings as L
from baldosa.plans import listings_sql as S
from tests.helpers import assert_same_rows, duck

CASES = [
    ("clean", L.clean_listings, S.CLEAN_LISTINGS_SQL),
    ("profile", L.listing_profile, S.LISTING_PROFILE_SQL),
    ("counts", L.listing_counts, S.LISTING_COUNTS_SQL),
    ("flags", L.keyword_flags, S.KEYWORD_FLAGS_SQL),
    ("flag_freq", L.keyword_flag_frequencies, S.KEYWORD_FLAG_FREQUENCIES_SQL),
    ("freq", L.neighbourhood_frequency, S.NEIGHBOURHOOD_FREQUENCY_SQL),
    ("top_other", L.top_neighbourhoods_with_other, S.TOP_NEIGHBOURHOODS_WITH_OTHER_SQL),
    ("cumulative", L.neighbourhood_cumulative_share, S.NEIGHBOURHOOD_CUMULATIVE_SHARE_SQL),
    ("districts", L.listing_districts, S.LISTING_DISTRICTS_SQL),
    ("contingency", L.district_zone_contingency, S.DISTRICT_ZONE_CONTINGENCY_SQL),
    ("expand", L.expand_contingency_counts, S.EXPAND_CONTINGENCY_COUNTS_SQL),
    ("correlation", L.correlation_matrix, S.CORRELATION_MATRIX_SQL),
    ("histogram", L.price_histogram, S.PRICE_HISTOGRAM_SQL),
    ("box", L.box_stats, S.BOX_STATS_SQL),
    ("grid", L.coordinate_density_grid, S.COORDINATE_DENSITY_GRID_SQL),
    ("dedupe", L.dedupe_listings, S.DEDUPE_LISTINGS_SQL),
    ("swap", L.swap_coordinates, S.SWAP_COORDINATES_SQL),
    ("order", L.enforce_area_order, S.ENFORCE_AREA_ORDER_SQL),
    ("patch", L.patch_listing_cells, S.PATCH_LISTING_CELLS_SQL),
    ("coords", L.impute_coordinates_by_neighbourhood, S.IMPUTE_COORDINATES_BY_NEIGHBOURHOOD_SQL),
    ("ratio", L.impute_area_by_ratio, S.IMPUTE_AREA_BY_RATIO_SQL),
    ("peer", L.impute_area_from_peer, S.IMPUTE_AREA_FROM_PEER_SQL),
    ("rooms", L.impute_room_counts, S.IMPUTE_ROOM_COUNTS_SQL),
    ("unit", L.unit_prices, S.UNIT_PRICES_SQL),
    ("log", L.log_prices, S.LOG_PRICES_SQL),
    ("bins", L.equal_width_bins, S.EQUAL_WIDTH_BINS_SQL),
    ("z", L.standardize_features, S.STANDARDIZE_FEATURES_SQL),
    ("ref", L.reference_price_lookup, S.REFERENCE_PRICE_LOOKUP_SQL),
    ("segment", L.sale_segment, S.SALE_SEGMENT_SQL),
    ("outliers", L.coordinate_outliers, S.COORDINATE_OUTLIERS_SQL),
    ("expensive", L.exclude_expensive_m2, S.EXCLUDE_EXPENSIVE_M2_SQL),
    ("complete", L.complete_cases, S.COMPLETE_CASES_SQL),
    ("remove", L.remove_named_listings, S.REMOVE_NAMED_LISTINGS_SQL),
    ("stack", L.stack_listing_sets, S.STACK_LISTING_SETS_SQL),
    ("lists", L.neighbourhood_lists, S.NEIGHBOURHOOD_LISTS_SQL),
    ("report", L.district_price_report, S.DISTRICT_PRICE_REPORT_SQL),
    ("ranks", L.average_rank, S.AVERAGE_RANK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_listing_job_matches_sql(spark, medium, name, job, sql):
    assert_same_rows(job(spark, medium), duck(medium), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_listing_job_on_odd_rows(spark, data_dir, name, job, sql):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_dir, "odd")
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_ads_are_told_apart_by_text_once(spark, capsys):
    """Only the description differs in ad 3; ads 1 and 2 are equal, as are 4 and 5, which have none."""
    texts = {1: "a", 2: "a", 3: "b", 4: None, 5: None}
    rows = [(i, -58.4, -34.6, "t", d, 50.0, None, 2, 1, 1) for i, d in texts.items()]
    names = "id long, lat double, lon double, title string, description string, surface_total double, surface_covered double"
    ads = spark.createDataFrame(rows, f"{names}, rooms int, bedrooms int, bathrooms int")
    repaired = L.repair(ads, text=False)
    assert "description" not in repaired.columns
    assert sorted(r.id for r in repaired.collect()) == [1, 3, 4]
    repaired.explain()
    assert "Aggregate" not in capsys.readouterr().out  # later passes read stored rows
