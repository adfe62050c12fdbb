"""Brute-force DuckDB SQL implementations of selected corpus jobs, used as references in tests."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)
_TERMS_SQL = rf"unnest(regexp_extract_all({_ASCII_LOWER_SQL('text')}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_SEARCH = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL
), normalisers AS (
    SELECT doc_id, 25 + 75 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN normalisers USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

_TRIMMED_LINE_SQL = r"regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')"

REPEATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM (SELECT *, {_ASCII_LOWER_SQL(_TRIMMED_LINE_SQL)} AS key FROM lines)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

_ASSIGN_CLUSTERS_SQL = """
assigned_{0} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM points JOIN centroids_{0} USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)""".format
_UPDATE_CENTROIDS_SQL = """
centroids_{1} AS MATERIALIZED (
    SELECT cluster, axis, coalesce(mean, c) AS c FROM centroids_{0} LEFT JOIN (
        SELECT cluster, axis, floor(sum(x) / count(*))::BIGINT AS mean
        FROM assigned_{0} JOIN points USING (vec_id) GROUP BY ALL
    ) USING (cluster, axis)
)""".format

EMBEDDING_CLUSTERS = f"""
WITH usable AS (
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), points AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM usable
), centroids_0 AS MATERIALIZED (
    SELECT cluster, axis, x AS c FROM points JOIN (
        SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster FROM usable
    ) USING (vec_id) WHERE cluster < 16
), {", ".join(f"{_ASSIGN_CLUSTERS_SQL(step)}, {_UPDATE_CENTROIDS_SQL(step, step + 1)}" for step in range(3))}, {_ASSIGN_CLUSTERS_SQL(3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_3 JOIN (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256 FROM centroids_3 GROUP BY ALL
) USING (cluster)
"""
