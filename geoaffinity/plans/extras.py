"""Reading-comprehension and augmentation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaffinity.operators import augment as AU
from geoaffinity.operators import qa as QA
from geoaffinity.sources.tables import read_table

SEED = 42
COPIES = 3


def flatten_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    return QA.flatten_qa(read_table(spark, data_dir, "qa_articles"))


def answer_token_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return QA.answer_token_spans(flatten_qa(spark, data_dir))


def qa_span_features(spark: SparkSession, data_dir: str, max_len: int = 254) -> DataFrame:
    flat = flatten_qa(spark, data_dir)
    return QA.qa_span_features(flat, QA.answer_token_spans(flat), max_len)


def exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return QA.exact_match(flatten_qa(spark, data_dir), read_table(spark, data_dir, "qa_guesses"))


def labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_posts", ["id", "tweet", "category", "other"])


def augment_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = AU.lexicon(read_table(spark, data_dir, "synonyms"))
    return AU.substitute_words(labelled_posts(spark, data_dir), lex, COPIES, SEED)


def augment_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.augment_typos(labelled_posts(spark, data_dir), COPIES, SEED)


def augment_neighbors(spark: SparkSession, data_dir: str, action: str = "substitute") -> DataFrame:
    posts = labelled_posts(spark, data_dir)
    neighbours = AU.vector_neighbours(posts, read_table(spark, data_dir, "word_vectors", ["word", "vector"]))
    return AU.substitute_words(posts, AU.lexicon(neighbours), COPIES, SEED,
                               insert=(action == "insert"))


def augmented_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = labelled_posts(spark, data_dir)
    originals = posts.select("id", F.lit(0).alias("copy"), "tweet", "category", "other")
    return originals.unionByName(augment_synonyms(spark, data_dir))


def posts_with_label(spark: SparkSession, data_dir: str, wanted: str = "Electronics") -> DataFrame:
    return AU.with_label(labelled_posts(spark, data_dir), wanted)


# ---- expected-result SQL (DuckDB) --------------------------------------------------------------
POSTS_WITH_LABEL_SQL = """
SELECT id, tweet, category, other FROM labelled_posts
WHERE coalesce(list_contains(list_transform(string_split(category, ','), lambda x: trim(x)), 'Electronics'), false)
"""

FLATTEN_QA_SQL = """
WITH p AS (SELECT article_id, title, unnest(paragraphs) AS p, generate_subscripts(paragraphs, 1) - 1 AS paragraph
           FROM qa_articles),
q AS (SELECT article_id, title, CAST(paragraph AS INTEGER) AS paragraph, p.context AS context, unnest(p.qas) AS q
      FROM p)
SELECT article_id, title, paragraph, context, q.id AS question_id, q.question AS question,
       q.answers[1].text AS answer_text, q.answers[1].answer_start AS answer_start,
       coalesce(list_transform(q.answers, lambda a: a.text), []) AS all_answers
FROM q
"""

# Lower-case, drop ASCII punctuation, drop the words a/an/the, squeeze white space.
_NORM = ("trim(regexp_replace(regexp_replace(regexp_replace(lower({x}), '[!-/:-@\\[-`{{-~]', '', 'g'), "
         "'\\b(a|an|the)\\b', ' ', 'g'), '\\s+', ' ', 'g'))")

EXACT_MATCH_SQL = f"""
WITH f AS ({FLATTEN_QA_SQL}),
q AS (SELECT question_id, list_transform(all_answers, lambda a: {_NORM.format(x="a")}) AS truth
      FROM f WHERE len(all_answers) > 0),
g AS (SELECT question_id, {_NORM.format(x="guess")} AS g FROM qa_guesses WHERE guess IS NOT NULL),
hits AS (SELECT DISTINCT q.question_id FROM q JOIN g USING (question_id) WHERE list_contains(q.truth, g.g))
SELECT count(*) AS questions, (SELECT count(*) FROM hits) AS matched,
       coalesce((SELECT count(*) FROM hits) / nullif(count(*), 0), 0.0) AS exact_match
FROM q
"""
