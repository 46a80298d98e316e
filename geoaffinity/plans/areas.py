"""Area jobs: geotagged points, neighbour profiles, density clusters, hulls and category affinity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaffinity.operators import areas as A
from geoaffinity.operators import features, hulls, quadtree, shifts, spatial
from geoaffinity.plans.posts import POSTS_SQL, posts
from geoaffinity.session import cut_lineage
from geoaffinity.sources.tables import read_table

EPS = 4000
MIN_POINTS = 10
NEIGHBOURS = 5
DENSITY_CELL = 10_000
SETTINGS = [(2000, 10), (4000, 10), (8000, 10), (40_000, 2)]


GEO_COLUMNS = ["id", "tweet", "place_id", "place_name", "location_geometry"]


def filter_posts(posts_df: DataFrame, filters: dict | None) -> DataFrame:
    """Rows whose columns equal the given values; raises on a column that posts do not have."""
    unknown = sorted(set(filters or {}) - set(posts_df.columns))
    if unknown:
        raise ValueError(f"posts have no columns {unknown}")
    for column, value in (filters or {}).items():
        posts_df = posts_df.where(F.col(column).eqNullSafe(F.lit(value)))
    return posts_df


def placed_posts(posts_df: DataFrame, filters: dict | None = None, more: list[str] | None = None) -> DataFrame:
    """The columns the area queries need of posts with an id and a place, materialised."""
    kept = filter_posts(posts_df, filters).where("place_id is not null and id is not null")
    return cut_lineage(kept.select(*GEO_COLUMNS, *(more or [])))


def geo_posts(spark: SparkSession, data_dir: str, place_name: str | None = None) -> DataFrame:
    """``placed_posts`` of the feed table, of all places or the named one."""
    return placed_posts(posts(spark, data_dir), {"place_name": place_name} if place_name is not None else None)


def points(spark: SparkSession, data_dir: str, place_name: str | None = None) -> DataFrame:
    return spatial.post_points(geo_posts(spark, data_dir, place_name))


def clusters(spark: SparkSession, data_dir: str, place_name: str | None = None) -> DataFrame:
    return spatial.density_clusters(points(spark, data_dir, place_name), EPS, MIN_POINTS)


def post_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points(spark, data_dir)


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.radius_pairs(points(spark, data_dir), EPS)


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return quadtree.nearest_neighbors(points(spark, data_dir), NEIGHBOURS)


def profile_points(spark: SparkSession, data_dir: str, place_name: str | None = None) -> DataFrame:
    return spatial.nearest_distance_profile(points(spark, data_dir, place_name))


def point_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.point_density(points(spark, data_dir), DENSITY_CELL)


def nn_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.distance_quantiles(spatial.nearest_distance_profile(points(spark, data_dir)))


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters(spark, data_dir)


def valid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.valid_clusters(clusters(spark, data_dir))


def cluster_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return hulls.cluster_hulls(clusters(spark, data_dir)).select("place_id", "cluster", "vertices", "polygon")


def summarize_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = geo_posts(spark, data_dir)
    labelled = spatial.density_clusters(spatial.post_points(geo), EPS, MIN_POINTS)
    return A.summarize_clusters(labelled, A.post_texts(geo))


@dataclass
class Areas:
    """Dense areas of posts: every point's cluster, valid clusters with size and polygon, hulls, and the posts' texts."""

    labelled: DataFrame
    summary: DataFrame
    hulls: DataFrame
    texts: DataFrame

    def word_sums(self, vectors: DataFrame, dims: int) -> DataFrame:
        """Sum and number of the known words' vectors in each valid cluster."""
        valid = self.labelled.join(self.summary.select("cluster"), "cluster", "left_semi")
        return A.cluster_vectors(valid, self.texts, vectors, dims)


def find_areas(geo: DataFrame, located: DataFrame, eps: int = EPS, min_points: int = MIN_POINTS) -> Areas:
    """Cluster the points ``located`` of the posts ``geo``."""
    labelled = cut_lineage(spatial.density_clusters(located, eps, min_points))
    hull = cut_lineage(hulls.cluster_hulls(labelled))
    summary = A.valid_clusters(labelled, hull).join(hull.select("cluster", "polygon"), "cluster")
    return Areas(labelled, summary, hull, A.post_texts(geo))


def score_areas(found: Areas, vectors: DataFrame, weights: DataFrame) -> DataFrame:
    """Areas with all categories, scored by a stored linear model over word vectors."""
    model = features.linear_model(weights)
    dims = len(model[0][2])
    return A.area_affinity(found.summary, found.word_sums(vectors, dims), model, dims)


def stored_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Word vectors and category weights of the data folder."""
    return read_table(spark, data_dir, "word_vectors", ["word", "vector"]), read_table(spark, data_dir, "category_weights")


def area_affinity(spark: SparkSession, data_dir: str, filters: dict | None = None, eps: int = EPS,
                  min_points: int = MIN_POINTS) -> DataFrame:
    """Dense areas ranked by category; ``filters`` are equal values of any post columns, ``eps`` is in micro-degrees."""
    geo = placed_posts(posts(spark, data_dir), filters)
    return score_areas(find_areas(geo, spatial.post_points(geo), eps, min_points), *stored_model(spark, data_dir))


def area_features(spark: SparkSession, data_dir: str, min_score: float = 0.1) -> DataFrame:
    geo = geo_posts(spark, data_dir)
    found = find_areas(geo, spatial.post_points(geo))
    return A.area_features(score_areas(found, *stored_model(spark, data_dir)), found.hulls, min_score)


def monthly_areas(posts_df: DataFrame, vectors: DataFrame, weights: DataFrame, filters: dict | None = None,
                  eps: int = EPS, min_points: int = MIN_POINTS) -> tuple[DataFrame, DataFrame]:
    """Scored areas of each place and UTC month, clustered on that month's posts alone, and their hulls."""
    geo = placed_posts(posts_df, filters, ["year", "month"])
    month = geo.where("year is not null").groupBy("id").agg(F.min(F.struct("year", "month")).alias("m"))
    # a place in one month is clustered as a place of its own
    located = spatial.post_points(geo).join(month, "id").withColumn("place_id", F.concat_ws("/", "m.year", "m.month", "place_id"))
    found = find_areas(geo, located, eps, min_points)
    parts = F.split("place_id", "/", 3)
    scored = score_areas(found, vectors, weights)
    return scored.select(parts[2].alias("place_id"), parts[0].cast("int").alias("year"), parts[1].cast("int").alias("month"),
                         "cluster", "size", "polygon", "categories"), found.hulls


def monthly_area_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense areas month by month, each ranked by category from its own month's posts."""
    return monthly_areas(posts(spark, data_dir), *stored_model(spark, data_dir))[0]


def area_shifts(spark: SparkSession, data_dir: str, eps: int = EPS, min_points: int = MIN_POINTS) -> DataFrame:
    """Which areas last, split, merge, appear or vanish from month to month, and how their categories change."""
    scored, found = monthly_areas(posts(spark, data_dir), *stored_model(spark, data_dir), eps=eps, min_points=min_points)
    return shifts.area_shifts(scored, found)


def area_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each known word of an area's posts speaks for the area's leading category."""
    geo = geo_posts(spark, data_dir)
    found = find_areas(geo, spatial.post_points(geo))
    vectors, weights = stored_model(spark, data_dir)
    scored = cut_lineage(score_areas(found, vectors, weights))
    return A.word_evidence(scored, found.labelled, found.texts, vectors, weights)


def compare_cluster_settings(spark: SparkSession, data_dir: str,
                             settings: list[tuple[int, int]] = SETTINGS) -> DataFrame:
    """What each (eps in micro-degrees, min_points) would find in each place."""
    return A.compare_settings(cut_lineage(points(spark, data_dir)), settings)


# ---- expected-result SQL (DuckDB) --------------------------------------------------------------

# One point per post id in integer micro-degrees (half away from zero).
POST_POINTS_SQL = f"""
WITH posts AS ({POSTS_SQL}),
pts AS (
  SELECT id, place_id,
         CAST(round(CAST(x_text AS DECIMAL(38, 12)) * 1000000) AS BIGINT) AS xm,
         CAST(round(CAST(y_text AS DECIMAL(38, 12)) * 1000000) AS BIGINT) AS ym
  FROM posts WHERE place_id IS NOT NULL AND id IS NOT NULL AND x_text IS NOT NULL
),
one AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY place_id, xm, ym) AS r FROM pts
)
SELECT place_id, id, xm, ym, xm / 1000000.0 AS x, ym / 1000000.0 AS y FROM one WHERE r = 1
"""

RADIUS_PAIRS_SQL = f"""
WITH p AS ({POST_POINTS_SQL})
SELECT a.place_id, a.id AS id_a, b.id AS id_b,
       sqrt(CAST((a.xm - b.xm) * (a.xm - b.xm) + (a.ym - b.ym) * (a.ym - b.ym) AS DOUBLE)) / 1000000.0 AS distance
FROM p a JOIN p b ON a.place_id = b.place_id
WHERE (a.xm - b.xm) * (a.xm - b.xm) + (a.ym - b.ym) * (a.ym - b.ym) <= 4000 * 4000
"""

POINT_DENSITY_SQL = f"""
WITH p AS ({POST_POINTS_SQL})
SELECT place_id, CAST(floor(xm / 10000.0) AS BIGINT) AS cell_x, CAST(floor(ym / 10000.0) AS BIGINT) AS cell_y,
       count(*) AS points
FROM p GROUP BY ALL
"""

NEAREST_NEIGHBORS_SQL = f"""
WITH p AS ({POST_POINTS_SQL}),
d AS (
  SELECT a.place_id, a.id, b.id AS neighbor_id,
         (a.xm - b.xm) * (a.xm - b.xm) + (a.ym - b.ym) * (a.ym - b.ym) AS d2
  FROM p a JOIN p b ON a.place_id = b.place_id AND a.id <> b.id
),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d2, neighbor_id) AS rank FROM d)
SELECT place_id, id, CAST(rank AS INTEGER) AS rank, neighbor_id, sqrt(CAST(d2 AS DOUBLE)) / 1000000.0 AS distance
FROM r WHERE rank <= 5
"""

PROFILE_POINTS_SQL = f"""
WITH n AS ({NEAREST_NEIGHBORS_SQL})
SELECT place_id, row_number() OVER (PARTITION BY place_id ORDER BY distance, id) AS position, id, distance
FROM n WHERE rank = 1
"""

# DBSCAN by definition: cores have >= 10 neighbours within eps (self included); clusters are
# components of core-core neighbour links named by their smallest core id; border points take
# the smallest cluster among their core neighbours; the rest is noise (-1).
DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE p AS ({POST_POINTS_SQL}),
n AS (SELECT a.id AS id_a, b.id AS id_b FROM p a JOIN p b ON a.place_id = b.place_id
      WHERE (a.xm - b.xm) * (a.xm - b.xm) + (a.ym - b.ym) * (a.ym - b.ym) <= 4000 * 4000),
core AS (SELECT id_a AS id FROM n GROUP BY id_a HAVING count(*) >= 10),
ce AS (SELECT n.id_a, n.id_b FROM n JOIN core c1 ON n.id_a = c1.id JOIN core c2 ON n.id_b = c2.id),
reach(id, label) AS (
  SELECT id, id FROM core
  UNION
  SELECT ce.id_b, reach.label FROM reach JOIN ce ON reach.id = ce.id_a
),
comp AS (SELECT id, min(label) AS cluster FROM reach GROUP BY id),
border AS (SELECT n.id_a AS id, min(comp.cluster) AS cluster FROM n JOIN comp ON n.id_b = comp.id
           WHERE n.id_a NOT IN (SELECT id FROM core) GROUP BY n.id_a)
SELECT p.place_id, p.id, p.xm, p.ym, comp.cluster IS NOT NULL AS is_core,
       coalesce(comp.cluster, border.cluster, -1) AS cluster
FROM p LEFT JOIN comp ON p.id = comp.id LEFT JOIN border ON p.id = border.id
"""

VALID_CLUSTERS_SQL = f"""
WITH c AS ({DENSITY_CLUSTERS_SQL}),
m AS (SELECT * FROM c WHERE cluster <> -1),
ends AS (SELECT cluster, arg_min(xm, (xm, ym)) AS x0, arg_min(ym, (xm, ym)) AS y0,
                arg_max(xm, (xm, ym)) AS x1, arg_max(ym, (xm, ym)) AS y1
         FROM m GROUP BY cluster),
ok AS (SELECT DISTINCT m.cluster FROM m JOIN ends USING (cluster)
       WHERE (x1 - x0) * (m.ym - y0) - (y1 - y0) * (m.xm - x0) <> 0)
SELECT any_value(place_id) AS place_id, cluster, count(DISTINCT id) AS size
FROM m WHERE cluster IN (SELECT cluster FROM ok) GROUP BY cluster
"""

# Micro-degrees as plain decimal degrees, no trailing zeros.
_MICRO_TEXT = ("regexp_replace(regexp_replace(CAST(CAST({c} AS DECIMAL(20, 0)) / 1000000 AS DECIMAL(26, 6))::VARCHAR,"
               " '0+$', ''), '\\.$', '')")

# Hull edges a->b of distinct cluster points with no point to their right and no point beyond
# b on their line; walked counter-clockwise from the smallest (xm, ym) vertex.
CLUSTER_HULLS_SQL = f"""
WITH RECURSIVE c AS ({DENSITY_CLUSTERS_SQL}),
v AS (SELECT cluster, place_id FROM ({VALID_CLUSTERS_SQL})),
pts AS (SELECT DISTINCT c.cluster, c.xm, c.ym FROM c JOIN v USING (cluster)),
e AS (
  SELECT a.cluster, a.xm AS ax, a.ym AS ay, b.xm AS bx, b.ym AS by
  FROM pts a JOIN pts b ON a.cluster = b.cluster AND (a.xm <> b.xm OR a.ym <> b.ym)
  WHERE NOT EXISTS (
    SELECT 1 FROM pts q WHERE q.cluster = a.cluster AND (
      (b.xm - a.xm) * (q.ym - a.ym) - (b.ym - a.ym) * (q.xm - a.xm) < 0
      OR ((b.xm - a.xm) * (q.ym - a.ym) - (b.ym - a.ym) * (q.xm - a.xm) = 0
          AND (q.xm - a.xm) * (b.xm - a.xm) + (q.ym - a.ym) * (b.ym - a.ym)
              > (b.xm - a.xm) * (b.xm - a.xm) + (b.ym - a.ym) * (b.ym - a.ym))))
    AND NOT EXISTS (
    SELECT 1 FROM pts q WHERE q.cluster = a.cluster AND (q.xm <> a.xm OR q.ym <> a.ym)
      AND (b.xm - a.xm) * (q.ym - a.ym) - (b.ym - a.ym) * (q.xm - a.xm) = 0
      AND (q.xm - a.xm) * (b.xm - a.xm) + (q.ym - a.ym) * (b.ym - a.ym) < 0)
),
start AS (SELECT cluster, arg_min(ax, (ax, ay)) AS x, arg_min(ay, (ax, ay)) AS y FROM e GROUP BY cluster),
walk(cluster, k, x, y) AS (
  SELECT cluster, 1, x, y FROM start
  UNION ALL
  SELECT w.cluster, w.k + 1, e.bx, e.by FROM walk w JOIN e ON e.cluster = w.cluster AND e.ax = w.x AND e.ay = w.y
  WHERE w.k < (SELECT count(*) FROM e e2 WHERE e2.cluster = w.cluster)
)
SELECT v.place_id, w.cluster, CAST(max(k) AS INTEGER) AS vertices,
       'POLYGON ((' || string_agg({_MICRO_TEXT.format(c="x")} || ' ' || {_MICRO_TEXT.format(c="y")}, ', ' ORDER BY k)
       || ', ' || arg_min({_MICRO_TEXT.format(c="x")} || ' ' || {_MICRO_TEXT.format(c="y")}, k) || '))' AS polygon
FROM walk w JOIN v USING (cluster) GROUP BY v.place_id, w.cluster
"""

SUMMARIZE_CLUSTERS_SQL = f"""
WITH c AS ({DENSITY_CLUSTERS_SQL}),
v AS ({VALID_CLUSTERS_SQL}),
h AS ({CLUSTER_HULLS_SQL}),
t AS (SELECT id, max(tweet) AS tweet FROM ({POSTS_SQL}) WHERE id IS NOT NULL GROUP BY id),
k AS (SELECT c.cluster, string_agg(t.tweet, chr(10) ORDER BY c.id) AS corpus
      FROM c JOIN t USING (id) WHERE c.cluster <> -1 GROUP BY c.cluster)
SELECT v.place_id, v.cluster, v.size, h.polygon, coalesce(k.corpus, '') AS corpus
FROM v JOIN h USING (cluster) LEFT JOIN k USING (cluster)
"""

# Mean known-word vector of each valid cluster's texts, scored by softmax and ranked.
AREA_AFFINITY_SQL = f"""
WITH s AS ({SUMMARIZE_CLUSTERS_SQL}),
c AS ({DENSITY_CLUSTERS_SQL}),
t AS (SELECT id, max(tweet) AS tweet FROM ({POSTS_SQL}) WHERE id IS NOT NULL GROUP BY id),
w AS (SELECT c.cluster, unnest(list_transform(regexp_extract_all(coalesce(t.tweet, ''), '[\\p{{L}}\\p{{N}}_]+'),
                                               lambda x: lower(x))) AS word
      FROM c JOIN t USING (id) WHERE c.cluster IN (SELECT cluster FROM s)),
e AS (SELECT w.cluster, unnest(v.vector) AS x, generate_subscripts(v.vector, 1) AS i
      FROM w JOIN word_vectors v USING (word)),
m AS (SELECT cluster, list(a ORDER BY i) AS vector FROM (SELECT cluster, i, avg(x) AS a FROM e GROUP BY cluster, i)
      GROUP BY cluster),
vec AS (SELECT s.cluster, coalesce(m.vector, list_transform(range((SELECT max(len(vector)) FROM word_vectors)),
                                                              lambda x: 0.0)) AS vector
        FROM s LEFT JOIN m USING (cluster)),
z AS (SELECT vec.cluster, cw.category,
             cw.bias + list_sum(list_transform(cw.weights, lambda q, i: q * vec.vector[i])) AS z
      FROM vec, category_weights cw),
p AS (SELECT cluster, category, exp(z - max(z) OVER (PARTITION BY cluster)) AS x FROM z),
q AS (SELECT cluster, category, x / sum(x) OVER (PARTITION BY cluster) AS score FROM p)
SELECT s.place_id, s.cluster, s.size, s.polygon,
       list({{'category': q.category, 'score': q.score}} ORDER BY q.score DESC, q.category) AS categories
FROM s JOIN q USING (cluster) GROUP BY s.place_id, s.cluster, s.size, s.polygon
"""

# Words of each valid cluster's posts, weighted by how often they occur and how far they point to its first category.
AREA_EVIDENCE_SQL = f"""
WITH s AS ({AREA_AFFINITY_SQL}),
c AS ({DENSITY_CLUSTERS_SQL}),
t AS (SELECT id, max(tweet) AS tweet FROM ({POSTS_SQL}) WHERE id IS NOT NULL GROUP BY id),
w AS (SELECT c.cluster, unnest(list_transform(regexp_extract_all(coalesce(t.tweet, ''), '[\\p{{L}}\\p{{N}}_]+'),
                                               lambda x: lower(x))) AS word
      FROM c JOIN t USING (id) WHERE c.cluster IN (SELECT cluster FROM s)),
n AS (SELECT cluster, word, count(*) AS occurrences FROM w WHERE word IN (SELECT word FROM word_vectors) GROUP BY cluster, word)
SELECT s.place_id, s.cluster, s.categories[1].category AS category, n.word, n.occurrences,
       n.occurrences / sum(n.occurrences) OVER (PARTITION BY s.cluster)
         * list_sum(list_transform(cw.weights, lambda q, i: q * v.vector[i])) AS contribution
FROM s JOIN n USING (cluster) JOIN word_vectors v USING (word) JOIN category_weights cw ON cw.category = s.categories[1].category
"""
