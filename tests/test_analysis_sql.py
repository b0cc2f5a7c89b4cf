import pytest

from terrapix.plans import analysis, areas

from .conftest import assert_same, data_dir, duck

CASES = [
    (analysis, "land_cover_change", analysis.LAND_COVER_CHANGE_SQL),
    (analysis, "class_transition_matrix", analysis.CLASS_TRANSITION_MATRIX_SQL),
    (analysis, "majority_filter", analysis.MAJORITY_FILTER_SQL),
    (analysis, "accuracy_assessment", analysis.ACCURACY_ASSESSMENT_SQL),
    (areas, "area_probability_summary", areas.AREA_PROBABILITY_SUMMARY_SQL),
    (areas, "area_class_area", areas.AREA_CLASS_AREA_SQL),
    (areas, "monthly_area_ndvi", areas.MONTHLY_AREA_NDVI_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_analyses_match_sql(spark, module, name, sql):
    root = data_dir("odd")
    assert_same(getattr(module, name)(spark, root), duck(root), sql)


def test_area_change_summary_matches_sql(spark):
    root = data_dir("sf0.01")
    assert_same(areas.area_change_summary(spark, root), duck(root), areas.AREA_CHANGE_SUMMARY_SQL)


def test_prediction_files_read_back_equal_predictions(spark):
    from terrapix.plans.records import prediction_file_check

    rows = prediction_file_check(spark, data_dir("odd")).collect()
    assert rows and all(r["ok"] for r in rows)
