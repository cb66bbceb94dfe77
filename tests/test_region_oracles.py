"""Region jobs against independent DuckDB formulations over the stored tables."""

from __future__ import annotations

import pytest

from geotally.plans import grid as G
from geotally.plans import regions as R
from geotally.plans import regions_sql as Q
from tests.conftest import duck_rows, rows_of

CASES = [
    (R.latest_entity_versions, Q.CURRENT_ENTITIES_SQL),
    (R.located_nodes, Q.LOCATED_NODES_SQL),
    (R.tagged_entities, Q.TAGGED_ENTITIES_SQL),
    (R.match_tags_documented, Q.DOCUMENTED_MATCHES_SQL),
    (R.match_tags_literal, Q.LITERAL_MATCHES_SQL),
    (R.match_tags_broad, Q.BROAD_MATCHES_SQL),
    (R.admin_boundaries, Q.LEVEL8_REGIONS_SQL),
    (R.relation_way_members, Q.REGION_WAY_MEMBERS_SQL),
    (R.relation_centres, Q.REGION_CENTRES_SQL),
    (R.way_node_refs, Q.WAY_NODE_REFS_SQL),
    (R.ring_edges, Q.CONCAT_RING_EDGES_SQL),
    (R.vertex_centroid, Q.RING_VERTEX_MEAN_SQL),
    (R.count_by_city_tag, Q.CITY_TAG_TOP25_SQL),
    (R.count_by_polygon_concat, Q.CONCAT_RING_BREWERY_TOP25_SQL),
    (R.missing_references, Q.MISSING_REFERENCES_SQL),
    (G.index_points, Q.NODE_CELLS_SQL),
    (G.points_per_cell, Q.DOCUMENTED_POINTS_PER_CELL_SQL),
    (R.read_entities, Q.ENTITY_ROWS_SQL),
    (R.way_lines, Q.WAY_LINES_SQL),
    (R.relation_lines, Q.REGION_LINES_SQL),
    (R.concat_ring, Q.CONCAT_RING_SQL),
    (R.angular_order, Q.ANGULAR_ORDER_SQL),
    (R.simplify_rings, Q.THINNED_RINGS_SQL),
    (R.simplification_drift, Q.THINNING_DRIFT_SQL),
    (R.count_by_polygon_simplified, Q.RAW_THINNED_NAME_TOP25_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    if which == "odd":
        import os

        from tests.conftest import data_root

        tables = os.path.join(data_root(), "odd")
    else:
        tables = request.getfixturevalue(which)
    got = job(spark, tables)
    assert rows_of(got) == duck_rows(sql, tables, ["osm_entities"], got.columns)
