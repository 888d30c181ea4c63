"""Every query with equivalent SQL returns the same rows as DuckDB over the same tables."""

import pytest

from oracle import assert_same, data_dir
from paddock.plans import analysis, cube, jobs, quality, racecraft, tables

CASES = [
    (tables, ["calendar_dimension", "dim_race", "dim_circuit", "dim_driver", "dim_constructor", "dim_status_coarse",
              "dim_status_groups", "unknown_members", "fact_result", "fact_qualifying", "fact_lap_time",
              "fact_pit_stop", "fact_driver_standing", "fact_constructor_standing", "fact_race_weekend"]),
    (cube, ["result_measures", "qualifying_measures", "lap_measures", "pit_measures", "standing_measures",
            "calculated_measures", "rollup_date_hierarchy", "rollup_circuit_hierarchy", "process_result_cube",
            "process_whole_cube",
            "cube_attributes", "level_members", "drill_down", "slice_dice", "top_members", "select_members",
            "crosstab", "drill_across", "cube_top_drivers", "cube_finish_by_decade", "cube_finish_by_year",
            "cube_top_teams", "cube_retirements", "cube_wins_crosstab", "cube_pit_and_lap"]),
    (analysis, ["top_winners", "champions_by_last_round", "dnf_rate_by_decade", "status_breakdown", "team_points",
                "pole_conversion", "fastest_pit_team", "lap_records", "wins_by_decade", "top_winners_gp",
                "champions", "fastest_pit_team_flagged", "pole_to_win", "home_advantage", "wins_by_continent",
                "circuit_best_laps", "qualifying_gap", "title_race", "constructor_reliability",
                "lap_pace_by_stint"]),
    (racecraft, ["overtaking_by_circuit", "teammate_qualifying_duel", "race_lap_chart", "reconcile_team_points"]),
    (quality, ["check_unique_keys", "check_foreign_keys", "check_column_rules", "check_hierarchies",
               "season_points_check"]),
]

PARAMS = [(mod, name) for mod, names in CASES for name in names]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name", PARAMS, ids=[n for _, n in PARAMS])
def test_query_matches_sql(spark, mod, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(mod, name)(spark, folder), folder, getattr(mod, f"{name.upper()}_SQL"))


def test_fact_result_basic_matches_sql(spark):
    folder = data_dir("odd")
    assert_same(tables.fact_result_basic(spark, folder), folder, tables.FACT_RESULT_BASIC_TABLE_SQL)


@pytest.mark.parametrize("name", ["load_basic_star", "reconcile_counts", "clean_source_tables"])
def test_load_counts_match_sql(spark, name):
    folder = data_dir("sf0.001")
    assert_same(getattr(jobs, name)(spark, folder), folder, getattr(jobs, f"{name.upper()}_SQL"))
