"""The catalog seen through its texts: areas to offer products in, names the taxonomy lacks, and vectors of documents."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaffinity.functions.text import word_tokens
from geoaffinity.operators import docvectors, features, spatial, vectors
from geoaffinity.operators.catalog import category_names
from geoaffinity.plans import areas, text
from geoaffinity.plans.posts import posts
from geoaffinity.session import cut_lineage, scratch_path
from geoaffinity.sources.tables import read_table


def mean_of(sums: DataFrame, key: str) -> DataFrame:
    """``key`` and mean ``vector`` from the vector sums of known words."""
    return sums.select(key, F.transform(vector_to_array("vsum"), lambda v: v / F.col("known")).alias("vector"))


def product_vectors(catalog: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Mean word vector of each ``asin`` over its distinct titles with descriptions; none without a known word."""
    texts = catalog.select("asin", "title", "description").distinct()
    tokens = texts.select("asin", F.concat(word_tokens(F.col("title")), word_tokens(F.col("description"))).alias("tokens"))
    return mean_of(features.token_vector_sums(tokens, "asin", "tokens", word_vectors), "asin")


def product_areas(spark: SparkSession, data_dir: str, filters: dict | None = None, k: int = 5) -> DataFrame:
    """For each catalog product the ``k`` areas whose posts speak most like its title and description.

    ``filters`` are equal values of any post columns.  Products and areas
    without a known word take no part.
    """
    words = text.word_vectors(spark, data_dir)
    geo = areas.placed_posts(posts(spark, data_dir), filters)
    found = areas.find_areas(geo, spatial.post_points(geo))
    spoken = mean_of(found.word_sums(words, text.vector_dims(words)), "cluster").withColumnRenamed("cluster", "word")
    products = product_vectors(read_table(spark, data_dir, "product_meta"), words)
    best = vectors.most_similar(products, cut_lineage(spoken), k, key="asin").withColumn("cluster", F.col("word").cast("long"))
    return best.join(found.summary.select("cluster", "place_id"), "cluster").select(
        "asin", "rank", "place_id", "cluster", "similarity")


def missing_names(catalog: DataFrame, known: DataFrame, scored: DataFrame, categories: list[str]) -> DataFrame:
    """Category names of ``catalog`` that are not a ``raw_name`` of ``known``, and what their products' texts speak for.

    ``scored`` has ``probabilities`` for each ``asin`` with a known word, in the order of ``categories``.
    """
    carried = cut_lineage(catalog.select("asin", F.explode(category_names(F.col("categories"))).alias("raw_name")).where(
        "raw_name != ''").distinct())
    known = known.select("raw_name").distinct()
    placed = carried.join(known, "raw_name", "left_semi").select("asin").distinct().withColumn("placed", F.lit(True))
    gaps = carried.join(known, "raw_name", "left_anti").join(placed, "asin", "left").join(
        scored.select("asin", "probabilities"), "asin", "left")
    counts = gaps.groupBy("raw_name").agg(F.count(F.lit(1)).alias("products"), F.count_if(F.col("placed").isNull()).alias("lost"))
    means = gaps.where("probabilities is not null").groupBy("raw_name").agg(
        vector_to_array(Summarizer.mean(array_to_vector("probabilities"))).alias("mean"))
    names = F.array(*[F.lit(c) for c in categories])
    best = means.select("raw_name", F.element_at(names, F.array_position("mean", F.array_max("mean")).cast("int")).alias("category"),
                        F.array_max("mean").alias("score"))
    return counts.join(best, "raw_name", "left").select("raw_name", "products", "lost", "category", "score")


def taxonomy_gaps(spark: SparkSession, data_dir: str, taxonomy: str = "main") -> DataFrame:
    """Catalog category names to add to the taxonomy: products lost for want of each, and the category their texts suggest."""
    catalog = read_table(spark, data_dir, "product_meta")
    model = text.category_model(spark, data_dir)
    scored = features.add_scores(product_vectors(catalog, text.word_vectors(spark, data_dir)), "vector", model)
    known = read_table(spark, data_dir, "category_map").where(F.col("taxonomy") == taxonomy)
    return missing_names(catalog, known, scored, [category for category, _, _ in model])


def train_document_vectors(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Learn document vectors from the train split, save them, and give every document its vector from the saved model."""
    path = model_path or scratch_path(spark, "document-vectors")
    docs = cut_lineage(text.split_documents(spark, data_dir))
    docvectors.train_document_vectors(docs.where("split = 'train'"), path)
    return docvectors.document_vectors(docs, path).select("categories", "document", "split", "vector")


# ---- expected-result SQL (DuckDB) --------------------------------------------------------------

# Mean vector of the known words in each product's distinct titles with descriptions.
_PRODUCT_VECTORS = """
pw AS (SELECT asin, unnest(list_transform(
              regexp_extract_all(coalesce(title, '') || chr(10) || coalesce(description, ''), '[\\p{L}\\p{N}_]+'),
              lambda x: lower(x))) AS word
       FROM (SELECT DISTINCT asin, title, description FROM product_meta)),
pe AS (SELECT asin, unnest(v.vector) AS x, generate_subscripts(v.vector, 1) AS i FROM pw JOIN word_vectors v USING (word)),
pv AS (SELECT asin, list(a ORDER BY i) AS vector FROM (SELECT asin, i, avg(x) AS a FROM pe GROUP BY asin, i) GROUP BY asin)
"""

PRODUCT_AREAS_SQL = f"""
WITH {_PRODUCT_VECTORS},
s AS ({areas.SUMMARIZE_CLUSTERS_SQL}),
aw AS (SELECT place_id, cluster, unnest(list_transform(regexp_extract_all(corpus, '[\\p{{L}}\\p{{N}}_]+'), lambda x: lower(x))) AS word
       FROM s),
ae AS (SELECT place_id, cluster, unnest(v.vector) AS x, generate_subscripts(v.vector, 1) AS i FROM aw JOIN word_vectors v USING (word)),
av AS (SELECT place_id, cluster, list(a ORDER BY i) AS vector
       FROM (SELECT place_id, cluster, i, avg(x) AS a FROM ae GROUP BY place_id, cluster, i) GROUP BY place_id, cluster),
c AS (SELECT asin, place_id, cluster, list_cosine_similarity(pv.vector, av.vector) AS similarity FROM pv, av),
r AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, cluster) AS rank FROM c)
SELECT asin, CAST(rank AS INTEGER) AS rank, place_id, cluster, similarity FROM r WHERE rank <= 5
"""

TAXONOMY_GAPS_SQL = f"""
WITH {_PRODUCT_VECTORS},
n AS (SELECT DISTINCT asin, unnest(flatten(list_filter(categories, lambda p: p IS NOT NULL))) AS raw_name FROM product_meta),
known AS (SELECT DISTINCT raw_name FROM category_map WHERE taxonomy = 'main' AND raw_name IS NOT NULL),
placed AS (SELECT DISTINCT asin FROM n JOIN known USING (raw_name)),
g AS (SELECT * FROM n WHERE raw_name <> '' AND raw_name NOT IN (SELECT raw_name FROM known)),
z AS (SELECT asin, category, bias + list_sum(list_transform(weights, lambda w, i: w * pv.vector[i])) AS z FROM pv, category_weights),
q AS (SELECT asin, category, exp(z) / sum(exp(z)) OVER (PARTITION BY asin) AS p FROM z),
m AS (SELECT raw_name, category, avg(p) AS score FROM g JOIN q USING (asin) GROUP BY raw_name, category),
b AS (SELECT *, row_number() OVER (PARTITION BY raw_name ORDER BY score DESC, category) AS r FROM m)
SELECT c.raw_name, c.products, c.lost, b.category, b.score
FROM (SELECT raw_name, count(*) AS products, count(*) FILTER (WHERE asin NOT IN (SELECT asin FROM placed)) AS lost
      FROM g GROUP BY raw_name) c
LEFT JOIN b ON b.raw_name = c.raw_name AND b.r = 1
"""
