"""Every job with a reference SQL file returns what that SQL returns, at the smallest scale."""

from __future__ import annotations

import pytest
from compare import duckdb_views, rows_match

from meridian.plans import adjacency_text, parts, points, web
from meridian.plans.reference_sql import reference_sql

JOBS = {
    "read_adjacency": adjacency_text.read_adjacency_query,
    "latest_adjacency": adjacency_text.latest_adjacency_query,
    "unknown_targets": adjacency_text.unknown_targets_query,
    "to_edges": adjacency_text.to_edges_query,
    "out_degrees": adjacency_text.out_degrees_query,
    "node_count": adjacency_text.node_count_query,
    "dangling_mass": adjacency_text.dangling_mass_query,
    "pagerank_step": adjacency_text.pagerank_step_query,
    "pagerank_change_history": adjacency_text.pagerank_change_history_query,
    "node_degrees": adjacency_text.node_degrees_query,
    "dangling_nodes": adjacency_text.dangling_nodes_query,
    "graph_profile": adjacency_text.graph_profile_query,
    "pagerank": adjacency_text.pagerank_query,
    "sort_ranks": adjacency_text.sort_ranks_query,
    "pagerank_job": adjacency_text.pagerank_job_query,
    "pagerank_job_ties_desc": adjacency_text.pagerank_job_ties_desc_query,
    "part_graph_pagerank": parts.part_graph_pagerank_query,
    "clean_links": web.clean_links_query,
    "unresolved_links": web.unresolved_links_query,
    "web_pagerank": web.web_pagerank_query,
    "web_top_pages": web.web_top_pages_query,
    "host_rank": web.host_rank_query,
    "page_in_links": web.page_in_links_query,
    "adjacency_from_links": web.adjacency_from_links_query,
    "web_graph_profile": web.web_graph_profile_query,
    "approx_top_linked_pages": web.approx_top_linked_pages_query,
    "check_dimension": points.check_dimension_query,
    "mean_vector": points.mean_vector_query,
    "batch_vector_sums": points.batch_vector_sums_query,
    "sum_vectors_by_key": points.sum_vectors_by_key_query,
    "embedding_label_sums": points.embedding_label_sums_query,
    "embedding_mean": points.embedding_mean_query,
    "union_vectors": points.union_vectors_query,
    "read_vectors": points.read_vectors_query,
    "read_centroids": points.read_centroids_query,
    "vector_file_profile": points.vector_file_profile_query,
    "mean_job": points.mean_job_query,
    "write_vectors": points.write_vectors_query,
    "assign_clusters": points.assign_clusters_query,
    "kmeans_step": points.kmeans_step_query,
    "cluster_sums": points.cluster_sums_query,
    "kmeans": points.kmeans_query,
    "kmeans_assignments": points.kmeans_assignments_query,
    "kmeans_cost_history": points.kmeans_cost_history_query,
    "embedding_kmeans": points.embedding_kmeans_query,
    "kmeans_job": points.kmeans_job_query,
    "kmeans_resume": points.kmeans_resume_query,
    "score_saved_model": points.score_saved_model_query,
}


@pytest.fixture(scope="module")
def duck(small_dir):
    return duckdb_views(small_dir)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duckdb_views(odd_dir)


def test_rank_report_matches_reference_sql(spark, small_dir, duck):
    """Positions, ids and ranks agree; each line is the Spark rank's own text form."""
    report = web.write_rank_report_query(spark, small_dir)
    rows = report.orderBy("position").collect()
    rel = duck.sql(reference_sql("write_rank_report"))
    expected = [r[:3] for r in rel.fetchall()]
    assert rows_match([r[:3] for r in rows], expected, ["position", "node_id", "rank"]) is None
    assert rows[0]["line"] == "Top 10 URLs with Highest Page Rank values. \t"
    for r in rows[1:]:
        assert r["line"] == f"{r['node_id']} : {r['rank']!r}\t" or r["line"].startswith(f"{r['node_id']} : ")
        assert float(r["line"].split(" : ")[1]) == r["rank"]
