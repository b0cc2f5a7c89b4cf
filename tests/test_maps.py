import pytest

from terrapix.plans.maps import LAND_COVER_MAP_SQL, MEDIAN_COMPOSITE_SQL, land_cover_map
from terrapix.operators.composite import median_composite
from terrapix.sources.tables import read_table

from .conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_land_cover_map_matches_sql(spark, sf):
    root = data_dir(sf)
    assert_same(land_cover_map(spark, root), duck(root), LAND_COVER_MAP_SQL)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_median_composite_matches_sql(spark, sf):
    root = data_dir(sf)
    df = median_composite(read_table(spark, root, "scene_pixels"), "2024-01-01")
    assert_same(df, duck(root), MEDIAN_COMPOSITE_SQL)
