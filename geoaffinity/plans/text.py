"""Text and feature queries over the built documents: tokens, vocabulary, sequences,
labels, samples, splits, embeddings, category scores and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer

from geoaffinity.functions import text as T
from geoaffinity.operators import features, metrics, vectors
from geoaffinity.operators import textprep as TP
from geoaffinity.plans.documents import BUILD_DOCUMENTS_SQL, documents, reviews_table
from geoaffinity.session import cut_lineage
from geoaffinity.sources.tables import read_table

VOCAB_SIZE = 20000
MAXLEN = 300
SEED = 42


def tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    return docs.select("categories", "document", T.word_tokens(F.col("document")).alias("tokens"))


def split_tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    return docs.select("categories", "document", T.split_tokens(F.col("document")).alias("tokens"))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors", ["word", "vector"])


def vector_dims(vectors: DataFrame) -> int:
    row = vectors.select(F.size("vector").alias("n")).first()
    return int(row["n"]) if row else 0


def embedded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build documents with tokens, ``known`` and mean ``vector``."""
    vecs = word_vectors(spark, data_dir)
    return features.mean_vectors(tokenized(spark, data_dir), None, "tokens", vecs, vector_dims(vecs))


def category_model(spark: SparkSession, data_dir: str):
    return features.linear_model(read_table(spark, data_dir, "category_weights"))


def scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    model = category_model(spark, data_dir)
    classes = [c for c, _, _ in model]
    emb = embedded(spark, data_dir)
    out = features.add_scores(emb, "vector", model).select("categories", "document", "probabilities")
    out = out.withColumn("predicted", metrics.predicted_labels(F.col("probabilities"), classes)) \
        .withColumn("truth", metrics.true_labels(F.col("categories")))
    return out, classes


# ---- named queries --------------------------------------------------------------------

def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenized(spark, data_dir)


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_tokenized(spark, data_dir).select("document", "tokens")


def punct_tokens(spark: SparkSession, data_dir: str, min_length: int = 2) -> DataFrame:
    docs = documents(spark, data_dir)
    return docs.select("document", T.punct_tokens(F.col("document"), min_length).alias("tokens"))


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenized(spark, data_dir).select("document", T.remove_stop_words(F.col("tokens")).alias("tokens"))


def vocabulary(spark: SparkSession, data_dir: str, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    return TP.vocabulary(split_tokenized(spark, data_dir), vocab_size)


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = tokenized(spark, data_dir)
    sizes = toks.agg(F.count(F.lit(1)).alias("documents"),
                     F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("long").alias("tokens"))
    distinct = toks.select(F.explode("tokens").alias("t")).agg(F.count_distinct("t"))
    return sizes.withColumn("distinct_tokens", distinct.scalar())


def clean_markup_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_table(spark, data_dir).select("asin", "reviewer_id", T.clean_markup(F.col("review_text")).alias("clean"))


def prepare_sequences(spark: SparkSession, data_dir: str, vocab_size: int = VOCAB_SIZE, maxlen: int = MAXLEN) -> DataFrame:
    toks = TP.with_row_key(split_tokenized(spark, data_dir), "_doc")
    vocab = TP.vocabulary(toks, vocab_size)
    return TP.encode_sequences(toks, vocab, maxlen).select("categories", "document", "tokenized_document")


def tag_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenized(spark, data_dir).select(F.col("tokens").alias("words"),
                                              T.split_labels(F.col("categories")).alias("tags"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    classes = TP.class_list(docs)
    return docs.select("categories", "document", TP.multi_hot(F.col("categories"), classes).alias("labels"))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.stratified_sample(documents(spark, data_dir), 0.1, SEED)


def multilabel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.multilabel_sample(documents(spark, data_dir), 0.1, SEED).select("categories", "document", "label")


def shuffle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.shuffle_rows(documents(spark, data_dir), SEED)


def split_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.split_dataset(documents(spark, data_dir), [0.7, 0.3], ["train", "test"], SEED)


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return embedded(spark, data_dir).select("categories", "document", "known", "vector")


def label_vectors_of(emb: DataFrame) -> DataFrame:
    labelled = emb.select(F.explode(T.split_labels(F.col("categories"))).alias("label"),
                          array_to_vector(F.col("vector")).alias("v"))
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("documents"),
                                         Summarizer.mean(F.col("v")).alias("m")).select(
        "label", "documents", vector_to_array(F.col("m")).alias("vector"))


def label_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_vectors_of(embedded(spark, data_dir))


def export_rows(spark: SparkSession, data_dir: str, test_size: float = 0.3) -> tuple[DataFrame, list[str]]:
    # written once: training reads the rows many times
    emb = cut_lineage(embedded(spark, data_dir).select("document", "vector", "categories"))
    classes = TP.class_list(emb)
    rows = emb.select("document", "vector", TP.multi_hot(F.col("categories"), classes).alias("labels"), "categories")
    rows = TP.split_dataset(rows, [1.0 - test_size, test_size], ["train", "test"], SEED)
    return rows, classes


def export_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = export_rows(spark, data_dir)
    return rows.select("document", "vector", "labels", "split")


def score_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = scored(spark, data_dir)
    return out.select("categories", "document", "probabilities")


def rank_categories(spark: SparkSession, data_dir: str, min_score: float = 0.1) -> DataFrame:
    out, classes = scored(spark, data_dir)
    ranked = out.withColumn("_r", features.ranked_pairs(F.col("probabilities"), classes))
    return ranked.select(
        "document", F.col("_r")[0]["category"].alias("top_category"),
        F.filter("_r", lambda p: p["score"] >= min_score).alias("ranked"))


def most_similar_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return vectors.most_similar(label_vectors(spark, data_dir), word_vectors(spark, data_dir), k)


def subset_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = scored(spark, data_dir)
    return metrics.subset_accuracy(out)


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    out, classes = scored(spark, data_dir)
    return metrics.label_confusion(out, classes)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out, classes = scored(spark, data_dir)
    return metrics.classification_report(out, classes)


# ---- expected-result SQL (DuckDB) --------------------------------------------------------------

# Seeded draw u(42, document): first 8 hex digits of md5('42:' || document) / 2^32.
_DRAW = "(('0x' || substr(md5('42:' || document), 1, 8))::UBIGINT / 4294967296.0)"

SPLIT_DOCUMENTS_SQL = f"""
SELECT categories, document, CASE WHEN {_DRAW} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM ({BUILD_DOCUMENTS_SQL})
"""

STRATIFIED_SAMPLE_SQL = f"""
SELECT categories, document FROM ({BUILD_DOCUMENTS_SQL}) WHERE categories IS NOT NULL AND {_DRAW} < 0.1
"""

SHUFFLE_DOCUMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_DRAW}, document, categories) AS position, categories, document
FROM ({BUILD_DOCUMENTS_SQL})
"""

# White-space tokens, lower-cased, listed punctuation deleted, empty pieces dropped.
_SPLIT_TOKENS = ("list_filter(list_transform(regexp_split_to_array(lower(document), '\\s+'), "
                 "lambda x: regexp_replace(x, '[?!()\"''#@$%^&*\\-_|+=\\[\\]{{}},./<>~¿]', '', 'g')), lambda x: x <> '')")

VOCABULARY_SQL = f"""
WITH t AS (SELECT unnest({_SPLIT_TOKENS}) AS word FROM ({BUILD_DOCUMENTS_SQL})),
c AS (SELECT word, count(*) AS count FROM t GROUP BY word)
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) - 1 AS INTEGER) AS id
FROM c ORDER BY count DESC, word LIMIT 20000
"""

CORPUS_SIZE_SQL = f"""
WITH t AS (SELECT list_transform(regexp_extract_all(document, '[\\p{{L}}\\p{{N}}_]+'), lambda x: lower(x)) AS tokens
           FROM ({BUILD_DOCUMENTS_SQL}))
SELECT count(*) AS documents, coalesce(sum(len(tokens)), 0) AS tokens,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(tokens) AS w FROM t)) AS distinct_tokens
FROM t
"""

_WORD_TOKENS = "list_transform(regexp_extract_all(coalesce(document, ''), '[\\p{L}\\p{Nd}_]+'), lambda x: lower(x))"

DOCUMENT_TOKENS_SQL = f"""
SELECT categories, document, {_WORD_TOKENS} AS tokens FROM ({BUILD_DOCUMENTS_SQL})
"""

SPLIT_TOKENS_SQL = f"""
SELECT document, {_SPLIT_TOKENS} AS tokens FROM ({BUILD_DOCUMENTS_SQL})
"""

PUNCT_TOKENS_SQL = f"""
SELECT document,
       list_filter(list_transform(regexp_extract_all(coalesce(document, ''),
                   '[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_\\s]+'), lambda x: lower(x)),
                   lambda x: length(x) >= 2) AS tokens
FROM ({BUILD_DOCUMENTS_SQL})
"""

# English stop words, as in the content-token query.
_STOP_WORDS = ("['a','an','and','are','as','at','be','but','by','for','if','in','into','is','it','no','not','of',"
               "'on','or','such','that','the','their','then','there','these','they','this','to','was','will','with']")

CONTENT_TOKENS_SQL = f"""
SELECT document, list_filter({_WORD_TOKENS}, lambda x: NOT list_contains({_STOP_WORDS}, x)) AS tokens
FROM ({BUILD_DOCUMENTS_SQL})
"""

TAG_DOCUMENTS_SQL = f"""
SELECT {_WORD_TOKENS} AS words, string_split(categories, ';') AS tags FROM ({BUILD_DOCUMENTS_SQL})
"""

ENCODE_LABELS_SQL = f"""
WITH d AS ({BUILD_DOCUMENTS_SQL}),
c AS (SELECT list_sort(list(DISTINCT l)) AS classes FROM (SELECT unnest(string_split(categories, ';')) AS l FROM d))
SELECT categories, document,
       list_transform(classes, lambda k: CASE WHEN list_contains(string_split(categories, ';'), k) THEN 1 ELSE 0 END)
         AS labels
FROM d, c
"""

MULTILABEL_SAMPLE_SQL = f"""
WITH e AS (SELECT categories, document, unnest(list_distinct(string_split(categories, ';'))) AS label
           FROM ({BUILD_DOCUMENTS_SQL}))
SELECT categories, document, label FROM e
WHERE ('0x' || substr(md5('42:' || label || ':' || document), 1, 8))::UBIGINT / 4294967296.0 < 0.1
"""

# Entities decoded in order, tags removed, '|||' to a space, links masked, lower-cased.
CLEAN_MARKUP_TEXT_SQL = r"""
SELECT asin, reviewer_id,
  lower(regexp_replace(
    replace(regexp_replace(
      replace(replace(replace(replace(replace(replace(review_text, '&amp;', '&'), '&lt;', '<'), '&gt;', '>'),
              '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '),
      '<[^<>]*>', '', 'g'), '|||', ' '),
    '(^|\s)(https?://|www\.)\S*', '\1sharedurl', 'g')) AS clean
FROM product_reviews
"""

# Mean known-word vectors per document row (rows keep their identity through rid).
EMBED_DOCUMENTS_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS rid, categories, document, {_WORD_TOKENS} AS tokens
           FROM ({BUILD_DOCUMENTS_SQL})),
t AS (SELECT rid, unnest(tokens) AS word FROM d),
k AS (SELECT rid, count(*) AS known FROM t JOIN word_vectors USING (word) GROUP BY rid),
e AS (SELECT rid, unnest(vector) AS v, generate_subscripts(vector, 1) AS i FROM t JOIN word_vectors USING (word)),
m AS (SELECT rid, list(a ORDER BY i) AS vector FROM (SELECT rid, i, avg(v) AS a FROM e GROUP BY rid, i) GROUP BY rid)
SELECT categories, document, CAST(coalesce(known, 0) AS INTEGER) AS known,
       coalesce(m.vector, list_transform(range((SELECT max(len(vector)) FROM word_vectors)), lambda x: 0.0)) AS vector
FROM d LEFT JOIN k USING (rid) LEFT JOIN m USING (rid)
"""

LABEL_VECTORS_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS rid, * FROM ({EMBED_DOCUMENTS_SQL})),
l AS (SELECT rid, unnest(string_split(categories, ';')) AS label, vector FROM e),
x AS (SELECT label, rid, unnest(vector) AS v, generate_subscripts(vector, 1) AS i FROM l)
SELECT label, (SELECT count(*) FROM l WHERE l.label = a.label) AS documents, list(m ORDER BY i) AS vector
FROM (SELECT label, i, avg(v) AS m FROM x GROUP BY label, i) a GROUP BY label
"""

# Softmax of bias + weights . vector per category, listed by category name.
_SCORED = f"""
WITH e AS (SELECT row_number() OVER () AS rid, * FROM ({EMBED_DOCUMENTS_SQL})),
z AS (SELECT rid, c.category,
             c.bias + list_sum(list_transform(c.weights, lambda w, i: w * e.vector[i])) AS z
      FROM e, category_weights c),
p AS (SELECT rid, category, exp(z - max(z) OVER (PARTITION BY rid)) AS x FROM z),
q AS (SELECT rid, category, x / sum(x) OVER (PARTITION BY rid) AS p FROM p)
"""

SCORE_CATEGORIES_SQL = f"""
{_SCORED}
SELECT e.categories, e.document, list(q.p ORDER BY q.category) AS probabilities
FROM q JOIN e USING (rid) GROUP BY rid, e.categories, e.document
"""

_SETS = f"""
{_SCORED},
s AS (SELECT rid, list_sort(list(category) FILTER (WHERE p > 0.5)) AS predicted FROM q GROUP BY rid),
r AS (SELECT rid, coalesce(predicted, []) AS predicted,
             list_sort(list_distinct(string_split(e.categories, ';'))) AS truth
      FROM e LEFT JOIN s USING (rid))
"""

SUBSET_ACCURACY_SQL = f"""
{_SETS}
SELECT count(*) AS rows, count(*) FILTER (WHERE predicted = truth) AS matches,
       coalesce(count(*) FILTER (WHERE predicted = truth) / nullif(count(*), 0), 0.0) AS accuracy
FROM r
"""

LABEL_CONFUSION_SQL = f"""
{_SETS}
SELECT c.category,
       count(*) FILTER (WHERE list_contains(predicted, c.category) AND list_contains(truth, c.category)) AS tp,
       count(*) FILTER (WHERE list_contains(predicted, c.category) AND NOT list_contains(truth, c.category)) AS fp,
       count(*) FILTER (WHERE NOT list_contains(predicted, c.category) AND list_contains(truth, c.category)) AS fn,
       count(*) FILTER (WHERE NOT list_contains(predicted, c.category) AND NOT list_contains(truth, c.category))
         AS tn
FROM r, category_weights c GROUP BY c.category
"""

RANK_CATEGORIES_SQL = f"""
{_SCORED},
a AS (SELECT rid, list({{'category': category, 'score': p}} ORDER BY p DESC, category) AS pairs FROM q GROUP BY rid)
SELECT e.document, a.pairs[1].category AS top_category, list_filter(a.pairs, lambda x: x.score >= 0.1) AS ranked
FROM a JOIN e USING (rid)
"""

MOST_SIMILAR_WORDS_SQL = f"""
WITH lv AS ({LABEL_VECTORS_SQL}),
w AS (SELECT word, CAST(vector AS DOUBLE[]) AS v FROM word_vectors),
s AS (
  SELECT lv.label, w.word,
         list_sum(list_transform(lv.vector, lambda a, i: a * w.v[i]))
           / (sqrt(list_sum(list_transform(lv.vector, lambda a: a * a)))
              * sqrt(list_sum(list_transform(w.v, lambda b: b * b)))) AS similarity
  FROM lv, w
  WHERE list_sum(list_transform(lv.vector, lambda a: a * a)) > 0 AND list_sum(list_transform(w.v, lambda b: b * b)) > 0
)
SELECT label, CAST(rank AS INTEGER) AS rank, word, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY similarity DESC, word) AS rank FROM s)
WHERE rank <= 10
"""

EXPORT_FEATURES_SQL = f"""
WITH e AS ({EMBED_DOCUMENTS_SQL}),
c AS (SELECT list_sort(list(DISTINCT l)) AS classes FROM (SELECT unnest(string_split(categories, ';')) AS l FROM e))
SELECT document, vector,
       list_transform(classes, lambda k: CASE WHEN list_contains(string_split(categories, ';'), k) THEN 1 ELSE 0 END)
         AS labels,
       CASE WHEN {_DRAW} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM e, c
"""

PREPARE_SEQUENCES_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS rid, categories, document, {_SPLIT_TOKENS} AS tokens
           FROM ({BUILD_DOCUMENTS_SQL})),
v AS ({VOCABULARY_SQL}),
t AS (SELECT rid, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos FROM d),
k AS (SELECT rid, list(v.id ORDER BY t.pos) AS ids FROM t JOIN v USING (word) GROUP BY rid),
kept AS (SELECT d.rid, d.categories, d.document, coalesce(k.ids[1:300], []) AS ids FROM d LEFT JOIN k USING (rid))
SELECT categories, document,
       list_concat(list_transform(range(300 - len(ids)), lambda x: CAST(0 AS INTEGER)), ids) AS tokenized_document
FROM kept
"""

CLASSIFICATION_REPORT_SQL = f"""
{_SETS},
conf AS (
  SELECT c.category AS label,
         count(*) FILTER (WHERE list_contains(predicted, c.category) AND list_contains(truth, c.category)) AS tp,
         count(*) FILTER (WHERE list_contains(predicted, c.category) AND NOT list_contains(truth, c.category)) AS fp,
         count(*) FILTER (WHERE NOT list_contains(predicted, c.category) AND list_contains(truth, c.category)) AS fn
  FROM r, category_weights c GROUP BY c.category
),
per AS (SELECT label, tp, fp, fn, tp + fn AS support,
               coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
        FROM conf),
per2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM per),
mic AS (SELECT coalesce(sum(tp) / nullif(sum(tp) + sum(fp), 0), 0.0) AS precision,
               coalesce(sum(tp) / nullif(sum(tp) + sum(fn), 0), 0.0) AS recall, sum(support) AS support FROM per2),
rows AS (SELECT coalesce(len(list_intersect(predicted, truth)) / nullif(len(predicted), 0), 0.0) AS p,
                coalesce(len(list_intersect(predicted, truth)) / nullif(len(truth), 0), 0.0) AS r FROM r)
SELECT label, precision, recall, f1, support FROM per2
UNION ALL
SELECT 'micro avg', precision, recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0), support
FROM mic
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM per2
UNION ALL
SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), sum(support) FROM per2
UNION ALL
SELECT 'samples avg', coalesce(avg(p), 0.0), coalesce(avg(r), 0.0),
       coalesce(avg(coalesce(2 * p * r / nullif(p + r, 0), 0.0)), 0.0), (SELECT sum(support) FROM per2) FROM rows
"""
