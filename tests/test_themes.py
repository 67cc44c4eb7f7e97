import numpy as np
import pytest

from feedlake.models.themes import centroid_table, cluster_themes
from tests import properties
from tests.comparing import rows_of
from tests.rows import make_df


@pytest.mark.parametrize("spread", [0.3, 0.1, 0.03])
def test_vectors_with_shared_offset_form_twelve_clusters(spark, tmp_path, spread):
    rng = np.random.default_rng(0)
    offset, centroids, noise = (
        rng.normal(size=(count, 32)) for count in (1, 12, 1_200)
    )
    points = offset + spread * (centroids[np.arange(1_200) % 12] + 0.1 * noise)
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(
        spark, "table_id bigint, vector array<double>", vectors.items()
    )
    themes_df = cluster_themes(
        vectors_df, centroid_table(spark, str(tmp_path / "centres"))
    )
    properties.assert_compact_clusters(rows_of(themes_df), vectors)
