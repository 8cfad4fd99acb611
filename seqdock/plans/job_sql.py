"""DuckDB statements that state what the job and run reports return.

Same conventions as :mod:`seqdock.plans.sheet_sql`.
"""

from __future__ import annotations

from seqdock.plans.catalog_sql import RUNS_CTE
from seqdock.plans.sheet_sql import SAMPLE_ROWS_CTE

# Counted events: distinct event_id, for a discovered run of a raw job; and the
# outcome of each such run.
STATUS_CTE = RUNS_CTE + """,
raw_runs AS (
    SELECT r.* FROM runs r JOIN job_requests j USING (job_id) WHERE j.source_kind = 'raw'
),
distinct_events AS (SELECT DISTINCT ON (event_id) * FROM run_events),
counted AS (
    SELECT e.* FROM distinct_events e JOIN raw_runs r USING (job_id, run_name)
),
outcome_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id, run_name
                                 ORDER BY attempt DESC, emitted_at DESC, event_id DESC) AS rn
    FROM counted
),
outcomes AS (
    SELECT job_id, run_name, exit_code, emitted_at, event_id, coalesce(exit_code = 0, false) AS success
    FROM outcome_ranked WHERE rn = 1
),
status AS (
    SELECT r.job_id, count(*)::INTEGER AS total,
           count(*) FILTER (WHERE o.success)::INTEGER AS completed,
           count(*) FILTER (WHERE NOT o.success)::INTEGER AS failed
    FROM raw_runs r LEFT JOIN outcomes o USING (job_id, run_name)
    GROUP BY r.job_id
),
job_status AS (
    SELECT *, CASE WHEN completed + failed < total THEN 'running'
                   WHEN completed = total THEN 'succeeded' ELSE 'failed' END AS status
    FROM status
)"""

RUN_MANIFEST = f"""
WITH {RUNS_CTE}
SELECT job_id, NULL::VARCHAR AS run_name, NULL::VARCHAR AS target, 'should start from raw files. ' AS error
FROM job_requests WHERE source_kind IS DISTINCT FROM 'raw'
UNION ALL
SELECT job_id, NULL, NULL, 'tried to produce fastq but did not find any bcl files. '
FROM job_requests j WHERE source_kind = 'raw' AND NOT EXISTS (SELECT 1 FROM runs r WHERE r.job_id = j.job_id)
UNION ALL
SELECT j.job_id, r.run_name, j.output_dir || '/fastqFiles/' || r.run_name, NULL
FROM job_requests j JOIN runs r USING (job_id) WHERE j.source_kind = 'raw'
"""

JOB_STATUS = f"""
WITH {STATUS_CTE}
SELECT job_id, total, completed, failed, status FROM job_status
"""

JOB_PROGRESS = f"""
WITH {STATUS_CTE},
first_success AS (
    SELECT job_id, run_name, arg_min(event_id, (received_at, event_id)) AS event_id
    FROM counted WHERE exit_code = 0 GROUP BY job_id, run_name
)
SELECT c.event_id, c.job_id, c.run_name, c.received_at,
       sum(CASE WHEN f.event_id IS NOT NULL THEN 1 ELSE 0 END)
           OVER (PARTITION BY c.job_id ORDER BY c.received_at, c.event_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::INTEGER AS completed
FROM counted c LEFT JOIN first_success f ON f.event_id = c.event_id
"""

JOB_ARTIFACTS = f"""
WITH {STATUS_CTE}
SELECT r.job_id, r.run_name, 'fastqFiles/' || r.run_name || '/Reports/html/index.html' AS path
FROM raw_runs r JOIN job_status s USING (job_id) WHERE s.status = 'succeeded'
"""

JOB_LOGS = f"""
WITH {STATUS_CTE},
finished AS (SELECT job_id FROM job_status WHERE status IN ('succeeded', 'failed')),
folders AS (
    SELECT job_id, string_agg(run_name || chr(10), '' ORDER BY run_name) AS folders
    FROM raw_runs WHERE job_id IN (SELECT job_id FROM finished) GROUP BY job_id
),
logs AS (
    SELECT job_id, string_agg(stdout, '' ORDER BY received_at, event_id) AS out_text,
           string_agg(stderr, '' ORDER BY received_at, event_id) AS err_text
    FROM counted WHERE job_id IN (SELECT job_id FROM finished) GROUP BY job_id
)
SELECT f.job_id,
       'List of folders where to expect BCL folder structure: ' || chr(10)
           || coalesce(d.folders, '') || coalesce(l.out_text, '') AS output,
       coalesce(l.err_text, '') AS error
FROM finished f LEFT JOIN folders d USING (job_id) LEFT JOIN logs l USING (job_id)
"""

RESUME_CONVERSION = f"""
WITH {STATUS_CTE}
SELECT r.job_id, r.run_name, CASE WHEN o.event_id IS NULL THEN 'no_outcome' ELSE 'failed' END AS reason
FROM raw_runs r LEFT JOIN outcomes o USING (job_id, run_name)
WHERE o.event_id IS NULL OR NOT o.success
"""

JOB_TURNAROUND = f"""
WITH {STATUS_CTE},
last_event AS (SELECT job_id, max(emitted_at) AS finished_at FROM counted GROUP BY job_id)
SELECT s.job_id, s.status, j.submitted_at, l.finished_at,
       (epoch_us(l.finished_at) - epoch_us(j.submitted_at)) / 3.6e9 AS hours
FROM job_status s JOIN job_requests j USING (job_id) LEFT JOIN last_event l USING (job_id)
WHERE s.status IN ('succeeded', 'failed')
"""

RUN_FAILURE_RATE_WEEKLY = """
WITH distinct_events AS (SELECT DISTINCT ON (event_id) * FROM run_events),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id, run_name
                                 ORDER BY attempt DESC, emitted_at DESC, event_id DESC) AS rn
    FROM distinct_events
),
outcomes AS (SELECT * FROM ranked WHERE rn = 1),
joined AS (
    SELECT i.model, timezone('UTC', o.emitted_at)::DATE AS day, coalesce(o.exit_code = 0, false) AS success
    FROM outcomes o JOIN run_folders f USING (run_name) JOIN instruments i USING (instrument)
)
SELECT model, (day - CAST(isodow(day) - 1 AS INTEGER)) AS week, count(*) AS runs,
       count(*) FILTER (WHERE NOT success) AS failed,
       100.0 * count(*) FILTER (WHERE NOT success) / count(*) AS fail_pct
FROM joined GROUP BY ALL
"""

OVERLAPPING_INSTRUMENT_RUNS = """
WITH finished AS (SELECT * FROM run_folders WHERE completed_at IS NOT NULL)
SELECT a.instrument, a.run_name AS run_a, b.run_name AS run_b,
       (epoch_us(least(a.completed_at, b.completed_at)) - epoch_us(greatest(a.started_at, b.started_at))) / 6e7
           AS overlap_minutes
FROM finished a JOIN finished b ON a.instrument = b.instrument AND a.run_name < b.run_name
WHERE greatest(a.started_at, b.started_at) < least(a.completed_at, b.completed_at)
"""

PREVIOUS_CONVERSION = """
SELECT j.job_id, j.experiment, p.job_id AS previous_job_id,
       (epoch_us(j.submitted_at) - epoch_us(p.submitted_at)) / 3.6e9 AS gap_hours
FROM job_requests j
LEFT JOIN LATERAL (
    SELECT q.job_id, q.submitted_at FROM job_requests q
    WHERE q.experiment = j.experiment AND q.submitted_at < j.submitted_at
    ORDER BY q.submitted_at DESC, q.job_id DESC LIMIT 1
) p ON true
"""

EXPERIMENT_SAMPLE_CHANGES = f"""
WITH {SAMPLE_ROWS_CTE},
ids AS (SELECT DISTINCT job_id, value AS sample_id FROM sample_cells WHERE name = 'Sample_ID'),
pairs AS (
    SELECT j.job_id, (
        SELECT q.job_id FROM job_requests q
        WHERE q.experiment = j.experiment AND q.submitted_at < j.submitted_at
        ORDER BY q.submitted_at DESC, q.job_id DESC LIMIT 1) AS previous_job_id
    FROM job_requests j
)
SELECT p.job_id, p.previous_job_id, 'added' AS change, i.sample_id
FROM pairs p JOIN ids i ON i.job_id = p.job_id
WHERE p.previous_job_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids x WHERE x.job_id = p.previous_job_id AND x.sample_id = i.sample_id)
UNION ALL
SELECT p.job_id, p.previous_job_id, 'removed', i.sample_id
FROM pairs p JOIN ids i ON i.job_id = p.previous_job_id
WHERE p.previous_job_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids x WHERE x.job_id = p.job_id AND x.sample_id = i.sample_id)
"""

SAMPLE_HISTORY = f"""
WITH {SAMPLE_ROWS_CTE},
jobs AS (
    SELECT job_id, experiment, submitted_at, row_number() OVER w AS n, lead(submitted_at) OVER w AS next_at
    FROM job_requests WHERE job_id IN (SELECT job_id FROM sample_cells)
    WINDOW w AS (PARTITION BY experiment ORDER BY submitted_at, job_id)
),
wide AS (
    SELECT job_id, row_no, max(value) FILTER (name = 'Sample_ID') AS sample_id, max(value) FILTER (name = 'Sample_Name') AS sample_name,
           max(value) FILTER (name = 'Sample_Project') AS project, max(value) FILTER (name = 'index') AS barcode
    FROM sample_cells GROUP BY ALL
),
listed AS (
    SELECT DISTINCT ON (job_id, sample_id) * FROM wide WHERE sample_id IS NOT NULL ORDER BY job_id, sample_id, row_no
),
marked AS (
    SELECT *, n - 1 IS NOT DISTINCT FROM lag(n) OVER w AND sample_name IS NOT DISTINCT FROM lag(sample_name) OVER w
              AND project IS NOT DISTINCT FROM lag(project) OVER w AND barcode IS NOT DISTINCT FROM lag(barcode) OVER w AS same
    FROM jobs JOIN listed USING (job_id) WINDOW w AS (PARTITION BY experiment, sample_id ORDER BY n)
),
numbered AS (
    SELECT *, count_if(NOT same) OVER (PARTITION BY experiment, sample_id ORDER BY n) AS version FROM marked
)
SELECT experiment, sample_id, version::INTEGER AS version, any_value(sample_name) AS sample_name,
       any_value(project) AS project, any_value(barcode) AS barcode, arg_min(job_id, n) AS first_job_id,
       min(submitted_at) AS valid_from, CASE WHEN count(*) = count(next_at) THEN max(next_at) END AS valid_to
FROM numbered GROUP BY experiment, sample_id, version
"""

LATE_EVENTS = """
WITH distinct_events AS (SELECT DISTINCT ON (event_id) * FROM run_events),
marked AS (
    SELECT *, max(emitted_at) OVER (ORDER BY received_at, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 10 MINUTE AS watermark
    FROM distinct_events
)
SELECT event_id, run_name, emitted_at, received_at, watermark,
       (epoch_us(watermark) - epoch_us(emitted_at)) / 6e7 AS lag_minutes
FROM marked WHERE emitted_at < watermark
"""

JOB_ACTIVITY_SESSIONS = """
WITH distinct_events AS (SELECT DISTINCT ON (event_id) * FROM run_events),
gaps AS (
    SELECT *, CASE WHEN lag(emitted_at) OVER w IS NULL
                     OR emitted_at - lag(emitted_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
    FROM distinct_events WINDOW w AS (PARTITION BY job_id ORDER BY emitted_at, event_id)
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY job_id ORDER BY emitted_at, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::INTEGER AS session_no
    FROM gaps
)
SELECT job_id, session_no, min(emitted_at) AS start, max(emitted_at) AS "end", count(*) AS events
FROM numbered GROUP BY job_id, session_no
"""

UPSERT_JOB_STATUS = f"""
WITH {STATUS_CTE}
SELECT job_id, total, completed, failed, status FROM job_status
WHERE job_id IN (SELECT job_id FROM counted)
"""

INGEST_RUN_EVENTS = """
SELECT event_id, any_value(job_id) AS job_id, any_value(run_name) AS run_name, any_value(attempt) AS attempt,
       any_value(exit_code) AS exit_code, any_value(stdout) AS stdout, any_value(stderr) AS stderr,
       any_value(emitted_at) AS emitted_at, any_value(received_at) AS received_at,
       (count(*) - 1)::INTEGER AS duplicates
FROM run_events GROUP BY event_id
"""

RUN_OUTCOMES_WINDOWED_STREAM = """
WITH distinct_events AS (SELECT DISTINCT ON (event_id) * FROM run_events),
marked AS (
    SELECT *, max(emitted_at) OVER (ORDER BY received_at, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 2 HOUR AS watermark
    FROM distinct_events
)
SELECT time_bucket(INTERVAL 1 HOUR, emitted_at) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE exit_code IS DISTINCT FROM 0) AS failures
FROM marked WHERE watermark IS NULL OR emitted_at >= watermark
GROUP BY ALL
"""

EXPLAIN_FAILURES = """
WITH events AS (SELECT DISTINCT ON (event_id) *, exit_code IS DISTINCT FROM 0 AS failed FROM run_events),
lines AS (
    SELECT event_id, emitted_at, failed, unnest(list_concat(
        regexp_split_to_array(coalesce(stdout, ''), '\\r\\n|\\r|\\n'), regexp_split_to_array(coalesce(stderr, ''), '\\r\\n|\\r|\\n')
    )) AS line
    FROM events
),
words AS (
    SELECT event_id, emitted_at, failed, list_filter(regexp_split_to_array(line, '[ \\t]+'), lambda w: w <> '') AS words FROM lines
),
patterns AS (
    SELECT event_id, emitted_at, failed, array_to_string(
        list_transform(words, lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '#' ELSE w END), ' ') AS pattern
    FROM words WHERE len(words) > 0
)
SELECT pattern, count(DISTINCT event_id) FILTER (WHERE failed) AS failed_events,
       count(DISTINCT event_id) FILTER (WHERE NOT failed) AS other_events,
       count(*) FILTER (WHERE failed) AS lines,
       100.0 * count(DISTINCT event_id) FILTER (WHERE failed) / (SELECT count(*) FROM events WHERE failed) AS failed_pct,
       100.0 * count(DISTINCT event_id) FILTER (WHERE NOT failed)
           / nullif((SELECT count(*) FROM events WHERE NOT failed), 0) AS other_pct,
       min(emitted_at) FILTER (WHERE failed) AS first_seen, max(emitted_at) FILTER (WHERE failed) AS last_seen
FROM patterns GROUP BY pattern HAVING bool_or(failed)
"""
