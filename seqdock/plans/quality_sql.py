"""DuckDB statements that state what the base-call quality reports return.

Same conventions as :mod:`seqdock.plans.sheet_sql`.
"""

from __future__ import annotations

QUALITY_BY_CYCLE = """
WITH passing AS (SELECT run_name, quals FROM clusters WHERE quals IS NOT NULL AND passed_filter IS NOT false),
calls AS (
    SELECT run_name, i::INTEGER AS cycle, ascii(substr(quals, i::INTEGER, 1)) - 33 AS q
    FROM passing, range(1, length(quals) + 1) t(i)
)
SELECT run_name, cycle, count(*) AS clusters, avg(q) AS mean_quality FROM calls GROUP BY run_name, cycle
"""

BASE_COMPOSITION_BY_CYCLE = """
WITH calls AS (
    SELECT run_name, i::INTEGER AS cycle, substr(bases, i::INTEGER, 1) AS b
    FROM clusters, range(1, length(bases) + 1) t(i)
)
SELECT run_name, cycle, count(*) AS calls,
       100.0 * count(*) FILTER (WHERE b = 'A') / count(*) AS a_pct,
       100.0 * count(*) FILTER (WHERE b = 'C') / count(*) AS c_pct,
       100.0 * count(*) FILTER (WHERE b = 'G') / count(*) AS g_pct,
       100.0 * count(*) FILTER (WHERE b = 'T') / count(*) AS t_pct,
       100.0 * count(*) FILTER (WHERE b = 'N') / count(*) AS n_pct
FROM calls GROUP BY run_name, cycle
"""

PASS_FILTER_BY_TILE = """
SELECT run_name, lane, tile, count(*) AS clusters,
       count(*) FILTER (WHERE passed_filter) AS passed,
       count(*) FILTER (WHERE NOT passed_filter) AS failed,
       count(*) FILTER (WHERE passed_filter IS NULL) AS unknown,
       CASE WHEN count(passed_filter) > 0
            THEN 100.0 * count(*) FILTER (WHERE passed_filter) / count(passed_filter) END AS pf_pct
FROM clusters GROUP BY run_name, lane, tile
"""

TILE_QUALITY_OUTLIERS = """
WITH calls AS (
    SELECT run_name, lane, tile, ascii(substr(quals, i::INTEGER, 1)) - 33 AS q
    FROM clusters, range(1, length(quals) + 1) t(i) WHERE quals IS NOT NULL
),
tiles AS (SELECT run_name, lane, tile, avg(q) AS mean_quality FROM calls GROUP BY ALL),
runs AS (SELECT run_name, avg(mean_quality) AS run_mean, stddev_pop(mean_quality) AS run_sd FROM tiles GROUP BY run_name)
SELECT t.run_name, t.lane, t.tile, t.mean_quality, r.run_mean, r.run_sd
FROM tiles t JOIN runs r USING (run_name)
WHERE r.run_sd > 0 AND t.mean_quality < r.run_mean - 3 * r.run_sd
"""

INGEST_CLUSTERS = """
WITH runs AS (
    SELECT run_name, any_value(read_cycles) AS read_cycles FROM run_folders GROUP BY run_name
)
SELECT c.cluster_id,
       reason IS NULL AS ok, reason
FROM (
    SELECT c.cluster_id,
           CASE WHEN r.run_name IS NULL THEN 'unknown_run'
                WHEN r.read_cycles IS NULL THEN 'no_read_structure'
                WHEN length(c.bases) <> list_sum(r.read_cycles) THEN 'bad_length'
                WHEN NOT regexp_full_match(c.bases, '[ACGTN]*') THEN 'bad_base'
                WHEN c.quals IS NULL THEN 'no_quals'
                WHEN length(c.quals) <> length(c.bases) OR NOT regexp_full_match(c.quals, '[!-J]*') THEN 'bad_quals'
           END AS reason
    FROM clusters c LEFT JOIN runs r USING (run_name)
) c
"""

# The exact rank rule the histogram quantiles follow: the smallest quality whose
# cumulative count reaches ceil(p * n).
APPROX_QUALITY_QUANTILES = """
WITH passing AS (SELECT run_name, quals FROM clusters WHERE quals IS NOT NULL AND passed_filter IS NOT false),
calls AS (
    SELECT run_name, i::INTEGER AS cycle, ascii(substr(quals, i::INTEGER, 1)) - 33 AS q
    FROM passing, range(1, length(quals) + 1) t(i)
),
hist AS (SELECT run_name, cycle, q, count(*) AS n FROM calls GROUP BY ALL),
cum AS (
    SELECT *, sum(n) OVER (PARTITION BY run_name, cycle ORDER BY q) AS c,
           sum(n) OVER (PARTITION BY run_name, cycle) AS total
    FROM hist
)
SELECT run_name, cycle,
       min(q) FILTER (WHERE c >= ceil(0.5 * total))::INTEGER AS p50,
       min(q) FILTER (WHERE c >= ceil(0.9 * total))::INTEGER AS p90
FROM cum GROUP BY run_name, cycle
"""
