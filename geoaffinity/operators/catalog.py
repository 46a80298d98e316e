"""Category-labelled documents from a product catalog and its reviews.

The taxonomy (raw catalog category name -> canonical category) is a table of any
size, joined with the distinct category paths of the catalog.  Catalog and
reviews are joined on ``asin`` with adaptive skew handling for the few hot products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoaffinity.functions.draws import uniform_draw
from geoaffinity.functions.text import clean_review, split_labels

DOCUMENT_COLUMNS = ["categories", "document"]


def ambiguous_names(taxonomy: DataFrame) -> DataFrame:
    """(taxonomy, raw_name) pairs that map to two or more categories, with them ';'-joined, sorted."""
    cats = F.array_sort(F.collect_set("category"))
    return taxonomy.groupBy("taxonomy", "raw_name").agg(cats.alias("cats")).where(F.size("cats") >= 2).select(
        "taxonomy", "raw_name", F.array_join("cats", ";").alias("categories"))


def load_taxonomy(category_map: DataFrame, name: str = "main") -> DataFrame:
    """One taxonomy as distinct ``raw_name, category``; raises if it is empty or maps a name to two categories."""
    chosen = category_map.where(F.col("taxonomy") == name)
    twice = ambiguous_names(chosen).first()
    if twice is not None:
        raise ValueError(f"taxonomy {name!r} maps {twice.raw_name!r} to more than one category")
    if chosen.isEmpty():
        raise ValueError(f"taxonomy {name!r} is empty")
    return chosen.select("raw_name", "category").distinct()


def category_names(categories: Column) -> Column:
    """All elements of all category paths (null paths skipped)."""
    return F.flatten(F.filter(categories, lambda p: p.isNotNull()))


def map_categories(catalog: DataFrame, taxonomy: DataFrame, sep: str = ";") -> DataFrame:
    """Each distinct value of ``categories`` with a known name, and its sorted ``canonical`` names joined by ``sep``.

    Many items share their paths, so these are mapped once and joined back.
    """
    names = catalog.select("categories").distinct().select("categories", F.explode(F.array_distinct(category_names(F.col("categories")))).alias("raw_name"))
    return names.join(taxonomy, "raw_name").groupBy("categories").agg(
        F.array_join(F.array_sort(F.collect_set("category")), sep).alias("canonical"))


def filter_catalog(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Catalog rows with some path element equal to a raw taxonomy name (exact, case-sensitive)."""
    known = map_categories(catalog, taxonomy).select("categories")
    return catalog.join(known, "categories", "left_semi").select(*catalog.columns)


def reviews_of(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviews whose asin is in ``catalog`` (semi join: a review is kept once)."""
    return reviews.join(catalog.select("asin"), "asin", "left_semi")


def categorize_catalog(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(asin, title, trimmed description, categories) for items with at least one mapped category."""
    return catalog.join(map_categories(catalog, taxonomy), "categories").select(
        "asin", "title", F.trim(F.col("description")).alias("description"), F.col("canonical").alias("categories")).where(
        F.col("categories") != "").distinct()


def catalog_documents(items: DataFrame, min_title: int = 3, min_body: int = 100) -> DataFrame:
    """Items whose trimmed title and description reach the lengths: title, newline, description."""
    ok = (F.length(F.trim(F.col("title"))) >= min_title) & (F.length(F.trim(F.col("description"))) >= min_body)
    return items.where(F.coalesce(ok, F.lit(False))).select(
        "categories", F.concat(F.col("title"), F.lit("\n"), F.col("description")).alias("document"))


def review_documents(reviews: DataFrame, items: DataFrame, min_title: int = 3, min_body: int = 100) -> DataFrame:
    """Reviews labelled by every categorized item of their asin, cleaned, gated: summary, newline, text."""
    labelled = reviews.select("asin", "summary", "review_text").join(items.select("asin", "categories"), "asin")
    cleaned = labelled.select(
        "categories", clean_review(F.col("summary")).alias("s"), clean_review(F.col("review_text")).alias("t"))
    ok = (F.length(F.col("s")) >= min_title) & (F.length(F.col("t")) >= min_body)
    return cleaned.where(F.coalesce(ok, F.lit(False))).select(
        "categories", F.concat(F.col("s"), F.lit("\n"), F.col("t")).alias("document"))


def sample_about(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Bernoulli sample of about ``n`` rows (fraction min(n, rows) / rows); n or seed <= 0: no sampling.

    Equal rows are numbered and each draws by its content and number, so a seed
    gives the same rows however the data is partitioned.
    """
    if n <= 0 or seed <= 0:
        return df
    rows = df.count()
    if rows == 0:
        return df
    content = F.to_json(F.struct(*df.columns))
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    draw = uniform_draw(seed, F.concat(F.sha2(content, 256), F.lit(":"), F.col("_copy").cast("string")))
    return numbered.where(draw < min(n, rows) / rows).select(*df.columns)


def category_titles(catalog: DataFrame) -> DataFrame:
    """Each raw category name with the asin and title of each (distinct) catalog row carrying it."""
    rows = catalog.select("asin", "title", "description", "categories", "price").distinct()
    return rows.select(F.explode(F.array_distinct(category_names(F.col("categories")))).alias("raw_name"), "asin", "title")


def document_labels(docs: DataFrame, sep: str = ";") -> DataFrame:
    """One row per (document row, label), labels split exactly (no trimming or de-duplication)."""
    return docs.select("categories", "document", F.explode(split_labels(F.col("categories"), sep)).alias("label"))


def label_counts(docs: DataFrame, min_count: int = 5000, sep: str = ";") -> DataFrame:
    """Documents per label, keeping labels with at least ``min_count``, descending."""
    labels = docs.select(F.explode(split_labels(F.col("categories"), sep)).alias("categories"), "document")
    return (labels.groupBy("categories").agg(F.count("document").alias("categoriescount"))
            .where(F.col("categoriescount") >= min_count)
            .orderBy(F.col("categoriescount").desc(), F.col("categories").asc()))


def label_baseline(docs: DataFrame, sep: str = ";") -> DataFrame:
    """Label occurrences, their shares per document and per occurrence, and the majority label(s)."""
    from pyspark.sql import Window

    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    counts = docs.select(F.explode(split_labels(F.col("categories"), sep)).alias("label")).groupBy("label").agg(
        F.count(F.lit(1)).alias("occurrences"))
    everything = Window.partitionBy(F.lit(0))
    return counts.select(
        "label", "occurrences",
        (F.col("occurrences") / n_docs).cast("double").alias("docs_share"),
        (F.col("occurrences") / F.sum("occurrences").over(everything)).cast("double").alias("occurrence_share"),
        (F.col("occurrences") == F.max("occurrences").over(everything)).alias("is_majority"),
    )
