"""Document building: the catalog/review job and the queries over its steps and output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoaffinity.operators import catalog as C
from geoaffinity.operators.profile import null_profile
from geoaffinity.sources.tables import read_table

STEPS = ["filter", "transform-metadata", "transform-reviews", "aggregate-documents"]
REQUIRES = {"transform-reviews": "transform-metadata", "aggregate-documents": "transform-metadata"}
CATALOG_COLUMNS = ["asin", "title", "description", "categories", "price"]


def check_steps(steps: list[str]) -> None:
    """Steps must be known, in pipeline order, and have what they need."""
    unknown = [s for s in steps if s not in STEPS]
    if unknown:
        raise ValueError(f"unknown steps: {unknown}")
    if [STEPS.index(s) for s in steps] != sorted(STEPS.index(s) for s in steps) or len(set(steps)) != len(steps):
        raise ValueError(f"steps out of order: {steps}")
    for step, needed in REQUIRES.items():
        if step in steps and needed not in steps:
            raise ValueError(f"step {step!r} needs step {needed!r}")


def build_documents_job(catalog: DataFrame, reviews: DataFrame, category_map: DataFrame,
                        steps: list[str] = STEPS, outputs: dict[str, str] | None = None,
                        documents_path: str | None = None, limit: int = 0, seed: int = 0,
                        taxonomy: str = "main") -> DataFrame:
    """Run the requested steps, saving each step output named in ``outputs``.

    ``outputs`` may name 'filter' (two folders: '<path>/metadata' and
    '<path>/reviews'), 'transform-metadata' and 'transform-reviews'.  The final
    documents are written to ``documents_path`` as Parquet, replacing earlier
    output, in as many files as the taxonomy has categories.  Returns the
    documents (or the last step's output) as a DataFrame.
    """
    outputs = dict(outputs or {})
    check_steps(steps)
    if not outputs and not documents_path:
        raise ValueError("at least one output must be requested")
    mapping = C.load_taxonomy(category_map, taxonomy)
    n_files = max(1, mapping.select("category").distinct().count())
    result = None
    items = None
    review_docs = None
    if "filter" in steps:
        catalog = C.filter_catalog(catalog, mapping)
        reviews = C.reviews_of(reviews, catalog)
        if "filter" in outputs:
            catalog.write.mode("overwrite").parquet(outputs["filter"] + "/metadata")
            reviews.write.mode("overwrite").parquet(outputs["filter"] + "/reviews")
        result = catalog
    if "transform-metadata" in steps:
        items = C.categorize_catalog(catalog, mapping)
        if "transform-metadata" in outputs:
            items.write.mode("overwrite").parquet(outputs["transform-metadata"])
        result = items
    if "transform-reviews" in steps:
        sampled = C.sample_about(reviews, limit, seed)
        review_docs = C.review_documents(sampled, items)
        if "transform-reviews" in outputs:
            review_docs.repartition(n_files).write.mode("overwrite").parquet(outputs["transform-reviews"])
        result = review_docs
    if "aggregate-documents" in steps:
        docs = C.catalog_documents(items)
        if review_docs is not None:
            docs = docs.unionByName(review_docs)
        if documents_path:
            docs.repartition(n_files).write.mode("overwrite").parquet(documents_path)
        result = docs
    return result


# ---- inputs ---------------------------------------------------------------------------

def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_meta", CATALOG_COLUMNS)


def reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def taxonomy(spark: SparkSession, data_dir: str, name: str = "main") -> DataFrame:
    return C.load_taxonomy(read_table(spark, data_dir, "category_map"), name)


def categorized(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.categorize_catalog(catalog_table(spark, data_dir), taxonomy(spark, data_dir))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents followed by review documents (no sampling)."""
    items = categorized(spark, data_dir)
    return C.catalog_documents(items).unionByName(C.review_documents(reviews_table(spark, data_dir), items))


# ---- named queries ---------------------------------------------------------------------

def build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(spark, data_dir)


def taxonomy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ambiguous_names(read_table(spark, data_dir, "category_map"))


def filter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_catalog(catalog_table(spark, data_dir), taxonomy(spark, data_dir))


def filtered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = C.filter_catalog(catalog_table(spark, data_dir), taxonomy(spark, data_dir))
    return C.reviews_of(reviews_table(spark, data_dir), kept)


def categorize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorized(spark, data_dir)


def catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.catalog_documents(categorized(spark, data_dir))


def review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.review_documents(reviews_table(spark, data_dir), categorized(spark, data_dir))


def sample_reviews(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    return C.sample_about(reviews_table(spark, data_dir), n, seed)


def category_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.category_titles(catalog_table(spark, data_dir))


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(catalog_table(spark, data_dir), CATALOG_COLUMNS)


def describe_categories(spark: SparkSession, data_dir: str, min_count: int = 5000) -> DataFrame:
    return C.label_counts(documents(spark, data_dir), min_count)


def document_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.document_labels(documents(spark, data_dir))


def label_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.label_baseline(documents(spark, data_dir))


# ---- expected-result SQL (DuckDB, tables as views under their names) ------------------------
TAXONOMY_CHECK_SQL = """
SELECT taxonomy, raw_name, array_to_string(list_sort(list_distinct(list(category))), ';') AS categories
FROM category_map GROUP BY taxonomy, raw_name HAVING count(DISTINCT category) >= 2
"""

FILTER_PRODUCTS_SQL = """
WITH m AS (SELECT DISTINCT raw_name FROM category_map WHERE taxonomy = 'main'),
items AS (SELECT row_number() OVER () AS rid, * FROM product_meta),
hit AS (SELECT DISTINCT rid FROM (SELECT rid, unnest(flatten(categories)) AS raw_name FROM items) JOIN m USING (raw_name))
SELECT asin, title, description, categories, price FROM items JOIN hit USING (rid)
"""

FILTERED_REVIEWS_SQL = f"""
SELECT * FROM product_reviews r
WHERE r.asin IN (SELECT asin FROM ({FILTER_PRODUCTS_SQL}))
"""

# Catalog items with their sorted, de-duplicated canonical categories.
CATEGORIZE_CATALOG_SQL = """
WITH m AS (SELECT raw_name, category FROM category_map WHERE taxonomy = 'main'),
items AS (SELECT row_number() OVER () AS rid, * FROM product_meta),
names AS (SELECT rid, unnest(flatten(categories)) AS raw_name FROM items),
cats AS (
  SELECT rid, array_to_string(list_sort(list_distinct(list(m.category))), ';') AS mapped
  FROM names JOIN m USING (raw_name) GROUP BY rid
)
SELECT DISTINCT asin, title, trim(description) AS description, mapped AS categories
FROM items JOIN cats USING (rid) WHERE mapped <> ''
"""

CATALOG_DOCUMENTS_SQL = f"""
SELECT categories, title || chr(10) || description AS document FROM ({CATEGORIZE_CATALOG_SQL})
WHERE length(trim(title)) >= 3 AND length(trim(description)) >= 100
"""

_CLEAN = "trim(regexp_replace(regexp_replace({c}, '&.+;', ''), '[''\"@#$%^&*<>_-]', '', 'g'))"

REVIEW_DOCUMENTS_SQL = f"""
WITH items AS ({CATEGORIZE_CATALOG_SQL}),
c AS (
  SELECT i.categories, {_CLEAN.format(c="r.summary")} AS s, {_CLEAN.format(c="r.review_text")} AS t
  FROM product_reviews r JOIN items i ON r.asin = i.asin
)
SELECT categories, s || chr(10) || t AS document FROM c WHERE length(s) >= 3 AND length(t) >= 100
"""

BUILD_DOCUMENTS_SQL = f"""
SELECT categories, document FROM ({CATALOG_DOCUMENTS_SQL})
UNION ALL
SELECT categories, document FROM ({REVIEW_DOCUMENTS_SQL})
"""

DOCUMENT_LABELS_SQL = f"""
SELECT categories, document, unnest(string_split(categories, ';')) AS label FROM ({BUILD_DOCUMENTS_SQL})
"""

LABEL_BASELINE_SQL = f"""
WITH d AS ({BUILD_DOCUMENTS_SQL}),
l AS (SELECT unnest(string_split(categories, ';')) AS label FROM d),
c AS (SELECT label, count(*) AS occurrences FROM l GROUP BY label)
SELECT label, occurrences,
       occurrences / (SELECT count(*) FROM d) AS docs_share,
       occurrences / (SELECT sum(occurrences) FROM c) AS occurrence_share,
       occurrences = (SELECT max(occurrences) FROM c) AS is_majority
FROM c
"""

CATALOG_NULL_PROFILE_SQL = """
SELECT column_name, nulls, total - nulls AS non_nulls, total FROM (
  SELECT 'asin' AS column_name, count(*) FILTER (WHERE asin IS NULL) AS nulls, count(*) AS total FROM product_meta
  UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL), count(*) FROM product_meta
  UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL), count(*) FROM product_meta
  UNION ALL SELECT 'categories', count(*) FILTER (WHERE categories IS NULL), count(*) FROM product_meta
  UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL), count(*) FROM product_meta
)
"""

CATEGORY_TITLES_SQL = """
WITH rows AS (SELECT DISTINCT asin, title, description, categories, price FROM product_meta)
SELECT unnest(list_distinct(flatten(categories))) AS raw_name, asin, title FROM rows
"""

DESCRIBE_CATEGORIES_SQL = f"""
SELECT categories, count(document) AS categoriescount FROM
  (SELECT unnest(string_split(categories, ';')) AS categories, document FROM ({BUILD_DOCUMENTS_SQL}))
GROUP BY categories HAVING count(document) >= 5000
ORDER BY categoriescount DESC, categories
"""
