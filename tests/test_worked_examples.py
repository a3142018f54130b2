"""Test queries on small synthetic datasets against hand-calculated results."""

import hashlib
from datetime import date, datetime, timedelta

import pytest

from farelane.plans import ridership, roads, shooting
from farelane.roads.rules import DEFAULT_RULES
from farelane.roads.successors import successor_candidates
from tests.compare import assert_same_rows
from tests.made_up import encode_linestring_wkb, make_link, write_tables

# One step is 0.001 degrees of latitude at 40.7 degrees north: 111.048 metres.
STEP_FEET = 364.33
STEP_MILES = STEP_FEET / 5280


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def make_northbound_link(
    link_id: int,
    start_node: int,
    end_node: int,
    name: str | None = "ELM",
    gap: float = 0,
    **overrides
) -> dict:
    """Build a link with node N placed N steps north of 40.7 degrees and its start point offset by `gap` steps."""
    wkb = encode_linestring_wkb(
        [(-74.0, 40.7 + (start_node + gap) / 1000), (-74.0, 40.7 + end_node / 1000)]
    )
    return make_link(link_id, start_node, end_node, name, geometry_wkb=wkb, **overrides)


def date_at_offset(offset: int) -> date:
    return date(2023, 9, 24) + timedelta(offset)


def counts(route: str, *daily_riders: tuple[int, float | None]) -> list[dict]:
    return [
        {
            "route_id": route,
            "service_date": str(date_at_offset(offset)),
            "riders": riders,
        }
        for offset, riders in daily_riders
    ]


def make_player(player_id: int, season: str, *shares: float | None) -> dict:
    columns = "player_id", "season", "pct_3_10", "pct_10_16", "pct_16_3p", "pct_3p"
    return dict(zip(columns, (player_id, season, *shares)))


def test_unnamed_link_allows_turn_of_exactly_45_degrees(spark):
    edges_df = spark.createDataFrame(
        [
            ("1", "F", "a", "b", "", "5", 350.0),
            ("2", "F", "b", "c", "", "5", 35.0),
            ("3", "F", "b", "d", "", "5", 35.001),
            ("4", "T", "b", "a", "", "5", 350.0),
            ("5", "F", "a", "b", "ELM", None, 0.0),
            ("6", "T", "b", "e", "ELM", None, 200.0),
        ],
        "link_id string, dir_code string, from_node string, to_node string, name_norm string, func_class string,"
        "bearing_deg double",
    )
    no_successor_rows = [
        (link_id, code, None, None, None, 0)
        for link_id, code in ("2F", "3F", "4T", "6T")
    ]
    expected = [
        ("1", "F", "2", "F", 45.0, 1),
        ("5", "F", "6", "T", 160.0, 0),
        *no_successor_rows,
    ]
    assert_same_rows(successor_candidates(edges_df, DEFAULT_RULES, hubs=None), expected)


def test_links_rejected(run):
    links = [
        make_link(1, 1, 2),
        *[make_link(2, 1, 2, code=None, geometry_wkb=None)] * 2,
        make_link(3, 1, 2, geometry_wkb=b"\1\1\0\0\0"),
        make_link(4, 1, 2, geometry_wkb=encode_linestring_wkb([(0.0, 91.0)])),
        make_link(5, 1, 2, geometry_wkb=encode_linestring_wkb([])),
        make_link(6, 1, 2, code="X", ref_in_id=None),
        make_link(7, 1, 2, code="F\t"),
    ]
    reasons = ["not_a_line", "malformed", "empty", "no_node", "no_direction"]
    expected = [
        ("2", "no_geometry", 2),
        *((str(link_id), reason, 1) for link_id, reason in enumerate(reasons, 3)),
    ]
    assert_same_rows(run(roads.links_rejected, road_links=links), expected)


def test_node_degrees(run):
    links = [make_link(1, 1, 2)] * 2 + [
        make_link(2, 2, 3, code="B"),
        make_link(3, 4, 2, code="T"),
        make_link(4, 4, 5),
        make_link(5, 6, 6),
    ]
    assert_same_rows(
        run(roads.node_degrees, road_links=links),
        [
            ("1", 0, 1, 1, "no_entry"),
            ("2", 2, 2, 3, "junction"),
            ("3", 1, 1, 1, "dead_end"),
            ("4", 1, 1, 2, "through"),
            ("5", 1, 0, 1, "no_exit"),
            ("6", 1, 1, 1, "dead_end"),
        ],
    )


def test_road_mileage_rollup(run):
    links = [make_northbound_link(1, 0, 1, l_postcode="01", func_class="5")] * 2
    links += [
        make_northbound_link(2, 1, 3, "elm ", l_postcode="01"),
        make_northbound_link(3, 3, 7, None, func_class="5", dir_travel="N"),
    ]
    expected_in_steps = [
        ("postcode_class", "01", "5", 1, 1, 1, 0),
        ("postcode_class", "01", None, 1, 1, 2, 0),
        ("postcode_class", None, "5", 1, 0, 4, 4),
        ("postcode", "01", None, 2, 1, 3, 0),
        ("postcode", None, None, 1, 0, 4, 4),
        ("class", None, "5", 2, 1, 5, 4),
        ("class", None, None, 1, 1, 2, 0),
        ("all", None, None, 3, 1, 7, 4),
    ]
    expected = [
        (*group, steps * STEP_MILES, unnamed_steps * STEP_MILES)
        for *group, steps, unnamed_steps in expected_in_steps
    ]
    assert_same_rows(
        run(roads.road_mileage_rollup, road_links=links), expected, tolerance=1e-4
    )


def test_chain_summary_and_gaps(run):
    links = [
        make_northbound_link(1, 0, 1, code="T"),
        make_northbound_link(2, 1, 4, code="T", gap=1),
    ]
    chain_id = hashlib.sha256(b"4-2-1").hexdigest()
    summary = (chain_id, "ELM", "4", "0", 2, 3 * STEP_FEET, 3 * STEP_MILES, 180.0, "S")
    assert_same_rows(
        run(roads.chain_summary, road_links=links), [summary], tolerance=1e-4
    )
    # Gaps use spherical distance, so they need a looser tolerance.
    assert_same_rows(
        run(roads.chain_gaps, road_links=links),
        [(chain_id, 1, "ELM", "1", "2", "1", STEP_FEET)],
        2e-3,
    )


def test_road_links_merge_updates(run):
    def make_update(
        update_id: int, day: int, change_type: str, link_id: int, name: str | None
    ) -> dict:
        metadata = {
            "update_id": update_id,
            "change_type": change_type,
            "published_at": datetime(2025, 9, day),
        }
        return metadata | make_link(link_id, 1, 2, name)

    updates = [
        *[
            make_update(9, 1, "CHANGE", 2, "earlier"),
            make_update(1, 2, "CHANGE", 2, "later"),
        ],
        *[
            make_update(2, 1, "CHANGE", 3, "same time"),
            make_update(3, 1, "DELETE", 3, None),
        ],
        *[
            make_update(4, 1, "DELETE", 4, None),
            make_update(5, 2, "ADD", 4, "back"),
            make_update(6, 1, "DELETE", 5, None),
        ],
    ]
    links = [make_link(link_id, 1, 2, "old") for link_id in (1, 1, 2, 3, 4)]
    merged_df = run(
        roads.road_links_merge_updates, road_links=links, road_link_updates=updates * 2
    )
    assert_same_rows(
        merged_df.select("link_id", "st_name"), [(1, "old"), (2, "later"), (4, "back")]
    )


def test_ridership_outliers(run):
    # Q1 and Q3 are the third and seventh of the nine non-null values: 10 and 14.
    rows = counts(
        "A", *((0, riders) for riders in (3, 4, 10, 11, 12, 13, 14, 21, 21, None))
    )
    expected = [("A", "2023-09-24", riders, 4.0, 20.0) for riders in (3, 21, 21)]
    assert_same_rows(run(ridership.ridership_outliers, total_ridership=rows), expected)


def test_ridership_rolling_mean(run):
    rows = counts("A", (0, 10), (0, 20), (3, None), (6, 25), (7, 45))
    expected = [
        ("A", date_at_offset(0), 15.0, 15.0, 1),
        ("A", date_at_offset(6), 25.0, 20.0, 2),
        ("A", date_at_offset(7), 45.0, 35.0, 2),
    ]
    assert_same_rows(
        run(ridership.ridership_rolling_mean, total_ridership=rows), expected
    )


def test_ridership_weekly_gap(run):
    rows = (
        counts("A13", (-8, 10), (-1, 30), (0, 40))
        + counts("X", (-7, 100), (6, 150))
        + counts("NEW", (0, 9))
    )
    expected = [(-2, 0.5, None, None), (-1, 1.5, 1.0, 0.5), (0, 2.0, 1.5, 0.5)]
    assert_same_rows(
        run(ridership.ridership_weekly_gap, total_ridership=rows), expected
    )


def test_control_route_matches(run):
    series = {
        "A13": [1, 3] * 8,
        "TWIN": [10, 50] * 8,
        "ALSO": [0, 1] * 7,
        "UNRELATED": [1, 1, 2, 2] * 4,
        "MIRROR": [3, 1] * 8,
        "FLAT": [5] * 16,
        "SHORT": [1, 3] * 6,
    }
    rows = [
        row
        for route, riders in series.items()
        for row in counts(route, *enumerate(riders, -16))
    ]
    matches = [
        (1, "ALSO", 14, 1.0),
        (2, "TWIN", 16, 1.0),
        (3, "UNRELATED", 16, 0.0),
        (4, "MIRROR", 16, -1.0),
    ]
    assert_same_rows(
        run(ridership.control_route_matches, total_ridership=rows),
        [("A13", *match) for match in matches],
    )


def test_route_trend_breaks(run):
    # The slope is 1 before the break and 3 after, so the pooled slope is 2. Day 0 intercepts are 10.5 + 3 and 21.5 - 1.
    rows = counts("A", (-2, 10), (-1, 11), (0, 20), (1, 23)) + counts(
        "B", (-1, 1), (0, 2), (1, 3)
    )
    assert_same_rows(
        run(ridership.route_trend_breaks, total_ridership=rows),
        [("A", 4, 13.5, 2.0, 7.0)],
    )


def test_player_shot_shifts(run):
    rows = [
        make_player(1, "1996-97", 0.2, 0.1, 0.1, None),
        make_player(1, "2008-2009", 0.1, 0.1, 0.2, 0.5),
        make_player(1, "2008-2009", float("nan"), 0.1, 0.2, 0.3),
        make_player(2, "2000-2001", 0.1, 0.1, 0.1, 0.1),
    ]
    expected = [(1, "2008-2009", "1996-97", -0.15, 0.1, 0.4)]
    assert_same_rows(run(shooting.player_shot_shifts, player_shooting=rows), expected)


def test_season_comparison_deep(run):
    rows = [
        make_player(1, "2000-2001", 0.4, 0.2, 0.4, 0.2),
        make_player(2, "2000-2001", None, None, None, None),
    ]
    rows += [
        make_player(1, "2008-2009", 0.1, 0.1, 0.1, 0.3),
        make_player(1, "2023-2024", 0.3, 0.05, 0.05, 0.5),
    ]
    assert_same_rows(
        run(shooting.season_comparison_deep, player_shooting=rows),
        [
            ("Short-Range Shots", 0.2, 0.1, -0.1, None, None, 0.3, None, 0.1),
            ("Mid-Range Shots", 0.3, 0.2, -0.1, None, None, 0.1, None, -0.2),
            ("Three-Pointers", 0.1, 0.3, 0.2, None, None, 0.5, None, 0.4),
        ],
    )
