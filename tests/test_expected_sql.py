"""Each query with an expected-result SQL statement gives the same multiset of rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from geoaffinity.plans import areas, documents, extras, models, posts, streams, text
from tests.compare import assert_same, duck

CASES = [
    ("post_statistics", posts.post_statistics, posts.POST_STATISTICS_SQL),
    ("filtered_post_statistics", posts.filtered_post_statistics, posts.FILTERED_POST_STATISTICS_SQL),
    ("ingest_posts", posts.ingest_posts, posts.INGEST_POSTS_SQL),
    ("place_breakdown", posts.place_breakdown, posts.PLACE_BREAKDOWN_SQL),
    ("geo_coverage", posts.geo_coverage, posts.GEO_COVERAGE_SQL),
    ("describe_places", posts.describe_places, posts.DESCRIBE_PLACES_SQL),
    ("feed_quarantine", posts.feed_quarantine, posts.FEED_QUARANTINE_SQL),
    ("capture_lag_profile", posts.capture_lag_profile, posts.CAPTURE_LAG_PROFILE_SQL),
    ("place_month_trends", posts.place_month_trends, posts.PLACE_MONTH_TRENDS_SQL),
    ("post_points", areas.post_points, areas.POST_POINTS_SQL),
    ("radius_pairs", areas.radius_pairs, areas.RADIUS_PAIRS_SQL),
    ("point_density", areas.point_density, areas.POINT_DENSITY_SQL),
    ("nearest_neighbors", areas.nearest_neighbors, areas.NEAREST_NEIGHBORS_SQL),
    ("taxonomy_check", documents.taxonomy_check, documents.TAXONOMY_CHECK_SQL),
    ("filter_products", documents.filter_products, documents.FILTER_PRODUCTS_SQL),
    ("filtered_reviews", documents.filtered_reviews, documents.FILTERED_REVIEWS_SQL),
    ("categorize_catalog", documents.categorize_catalog, documents.CATEGORIZE_CATALOG_SQL),
    ("catalog_documents", documents.catalog_documents, documents.CATALOG_DOCUMENTS_SQL),
    ("review_documents", documents.review_documents, documents.REVIEW_DOCUMENTS_SQL),
    ("build_documents", documents.build_documents, documents.BUILD_DOCUMENTS_SQL),
    ("document_labels", documents.document_labels, documents.DOCUMENT_LABELS_SQL),
    ("label_baseline", documents.label_baseline, documents.LABEL_BASELINE_SQL),
    ("catalog_null_profile", documents.catalog_null_profile, documents.CATALOG_NULL_PROFILE_SQL),
    ("category_titles", documents.category_titles, documents.CATEGORY_TITLES_SQL),
    ("split_documents", text.split_documents, text.SPLIT_DOCUMENTS_SQL),
    ("stratified_sample", text.stratified_sample, text.STRATIFIED_SAMPLE_SQL),
    ("shuffle_documents", text.shuffle_documents, text.SHUFFLE_DOCUMENTS_SQL),
    ("vocabulary", text.vocabulary, text.VOCABULARY_SQL),
    ("corpus_size", text.corpus_size, text.CORPUS_SIZE_SQL),
    ("posts_with_label", extras.posts_with_label, extras.POSTS_WITH_LABEL_SQL),
    ("document_tokens", text.document_tokens, text.DOCUMENT_TOKENS_SQL),
    ("split_tokens", text.split_tokens, text.SPLIT_TOKENS_SQL),
    ("punct_tokens", text.punct_tokens, text.PUNCT_TOKENS_SQL),
    ("content_tokens", text.content_tokens, text.CONTENT_TOKENS_SQL),
    ("tag_documents", text.tag_documents, text.TAG_DOCUMENTS_SQL),
    ("encode_labels", text.encode_labels, text.ENCODE_LABELS_SQL),
    ("multilabel_sample", text.multilabel_sample, text.MULTILABEL_SAMPLE_SQL),
    ("clean_markup_text", text.clean_markup_text, text.CLEAN_MARKUP_TEXT_SQL),
    ("masked_post_text", models.masked_post_text, models.MASKED_POST_TEXT_SQL),
    ("language_examples", models.language_examples, models.LANGUAGE_EXAMPLES_SQL),
    ("spam_features", models.spam_features, models.SPAM_FEATURES_SQL),
    ("embed_documents", text.embed_documents, text.EMBED_DOCUMENTS_SQL),
    ("label_vectors", text.label_vectors, text.LABEL_VECTORS_SQL),
    ("score_categories", text.score_categories, text.SCORE_CATEGORIES_SQL),
    ("subset_accuracy", text.subset_accuracy, text.SUBSET_ACCURACY_SQL),
    ("label_confusion", text.label_confusion, text.LABEL_CONFUSION_SQL),
    ("classification_report", text.classification_report, text.CLASSIFICATION_REPORT_SQL),
    ("describe_categories", documents.describe_categories, documents.DESCRIBE_CATEGORIES_SQL),
    ("profile_points", areas.profile_points, areas.PROFILE_POINTS_SQL),
    ("flatten_qa", extras.flatten_qa, extras.FLATTEN_QA_SQL),
    ("exact_match", extras.exact_match, extras.EXACT_MATCH_SQL),
    ("rank_categories", text.rank_categories, text.RANK_CATEGORIES_SQL),
    ("most_similar_words", text.most_similar_words, text.MOST_SIMILAR_WORDS_SQL),
    ("export_features", text.export_features, text.EXPORT_FEATURES_SQL),
    ("prepare_sequences", text.prepare_sequences, text.PREPARE_SEQUENCES_SQL),
    ("density_clusters", areas.density_clusters, areas.DENSITY_CLUSTERS_SQL),
    ("valid_clusters", areas.valid_clusters, areas.VALID_CLUSTERS_SQL),
    ("cluster_hulls", areas.cluster_hulls, areas.CLUSTER_HULLS_SQL),
    ("summarize_clusters", areas.summarize_clusters, areas.SUMMARIZE_CLUSTERS_SQL),
    ("area_affinity", areas.area_affinity, areas.AREA_AFFINITY_SQL),
    ("monthly_place_stream", streams.monthly_place_stream, streams.MONTHLY_PLACE_STREAM_SQL),
    ("spam_training_set", models.spam_training_set, models.SPAM_TRAINING_SET_SQL),
    ("country_code_index", models.country_code_index, models.COUNTRY_CODE_INDEX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_root, folder, name, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(query(spark, data_dir), duck(data_dir), sql)
