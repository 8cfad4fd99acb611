"""DuckDB statements that state what the file-catalog jobs return.

Same conventions as :mod:`seqdock.plans.sheet_sql`; the sample rows come from
its parsing CTEs.
"""

from __future__ import annotations

from seqdock.plans.sheet_sql import SAMPLE_ROWS_CTE

RUNS_CTE = """
runs AS (
    SELECT DISTINCT e.job_id, e.name AS run_name
    FROM file_entries e JOIN job_requests j ON e.job_id = j.job_id AND e.parent = j.raw_dir
    WHERE e.is_dir
)"""

ROOTS_CTE = """
roots AS (
    SELECT DISTINCT e.job_id, j.output_dir, e.name AS run_name, e.path AS root
    FROM file_entries e JOIN job_requests j ON e.job_id = j.job_id AND e.parent = j.output_dir || '/fastqFiles'
    WHERE e.is_dir
)"""

# Sample identity per accepted sheet row, trimmed and as written, plus the data header.
SAMPLE_IDS_CTE = SAMPLE_ROWS_CTE + """,
sample_ids AS (
    SELECT a.job_id, a.row_no, a.names,
           max(CASE WHEN c.name = 'Sample_ID' THEN c.value END) AS sample_id,
           max(CASE WHEN c.name = 'Sample_Name' THEN c.value END) AS sample_name,
           max(CASE WHEN c.name = 'Sample_Project' THEN c.value END) AS project,
           max(CASE WHEN c.name = 'Sample_ID' THEN c.raw_value END) AS raw_id,
           max(CASE WHEN c.name = 'Sample_Project' THEN c.raw_value END) AS raw_project
    FROM accepted a LEFT JOIN sample_cells c ON c.job_id = a.job_id AND c.row_no = a.row_no
    GROUP BY a.job_id, a.row_no, a.names
),
infos AS (
    SELECT DISTINCT job_id, sample_id, sample_name, project FROM sample_ids
    WHERE sample_id IS NOT NULL AND sample_name IS NOT NULL AND project IS NOT NULL
)"""

CATALOG_CTE = SAMPLE_IDS_CTE + "," + RUNS_CTE + "," + ROOTS_CTE + """,
listed_dirs AS (SELECT DISTINCT job_id, path FROM file_entries WHERE is_dir),
listed_files AS (SELECT DISTINCT job_id, parent, name, path, size FROM file_entries WHERE NOT is_dir),
by_sample AS (
    SELECT r.job_id, r.run_name, r.root, i.sample_id, i.sample_name, i.project,
           concat_ws('/', r.root, nullif(i.project, ''), nullif(i.sample_id, '')) AS folder
    FROM roots r JOIN infos i USING (job_id)
),
by_sample_files AS (
    SELECT b.job_id, b.run_name, b.root, b.folder, b.sample_id, b.sample_name, b.project,
           coalesce(list_sort(list(DISTINCT f.path) FILTER (WHERE f.path IS NOT NULL)), []::VARCHAR[]) AS files
    FROM by_sample b
    JOIN listed_dirs d ON d.job_id = b.job_id AND d.path = b.folder
    LEFT JOIN listed_files f ON f.job_id = b.job_id AND f.parent = b.folder
         AND starts_with(f.name, b.sample_name) AND ends_with(f.name, '.fastq.gz')
    GROUP BY ALL
),
undetermined AS (
    SELECT DISTINCT e.job_id, r.run_name, r.root, e.path, e.size
    FROM file_entries e JOIN roots r ON e.job_id = r.job_id AND e.parent = r.root
    WHERE starts_with(e.name, 'Undetermined') AND ends_with(e.name, 'fastq.gz')
),
plan_rows AS (
    SELECT job_id, run_name, 'sample' AS kind, sample_id, sample_name, project, folder AS base, files AS sources
    FROM by_sample_files
    UNION ALL
    SELECT job_id, run_name, 'undetermined', NULL, NULL, NULL, root, list_sort(list(DISTINCT path))
    FROM undetermined GROUP BY job_id, run_name, root
),
plan AS (
    SELECT job_id, run_name, kind, sample_id, sample_name, project,
           CASE WHEN len(sources) > 0 THEN base || '/' || (
               CASE WHEN regexp_extract(regexp_extract(sources[1], '[^/]*$'),
                                        '.{3,50}_L\\d{1,5}_.{2,40}\\.fastq\\.gz') = ''
                    THEN 'undefined.fastq.gz'
                    ELSE regexp_replace(regexp_extract(regexp_extract(sources[1], '[^/]*$'),
                                                       '.{3,50}_L\\d{1,5}_.{2,40}\\.fastq\\.gz'),
                                        'L\\d{3,4}', 'L_ALL', 'g') END) END AS target,
           sources
    FROM plan_rows
)"""


def _fastq_in_sample_folders(project: str, sample_id: str, name_rule: str) -> str:
    return f"""
WITH {CATALOG_CTE},
folders AS (
    SELECT DISTINCT r.job_id, r.output_dir,
           concat_ws('/', r.root, nullif({project}, ''), nullif({sample_id}, '')) AS folder
    FROM roots r JOIN sample_ids s USING (job_id)
    WHERE list_contains(s.names, 'Sample_Project') AND list_contains(s.names, 'Sample_ID')
),
hits AS (
    SELECT DISTINCT f.job_id, f.path, substr(f.path, length(d.output_dir) + 2) AS relative_path, f.size
    FROM listed_files f JOIN folders d ON f.job_id = d.job_id AND f.parent = d.folder
    WHERE {name_rule}
)
SELECT job_id, path, relative_path, size FROM hits
"""


DISCOVER_RUNS = f"""
WITH {RUNS_CTE}
SELECT job_id, run_name FROM runs
"""

PRODUCED_FASTQ_FILES = _fastq_in_sample_folders(
    "coalesce(s.project, '')", "coalesce(s.sample_id, '')", "ends_with(f.name, '.fastq.gz')"
)

MERGED_FASTQ_FILES = _fastq_in_sample_folders(
    "coalesce(s.raw_project, '')",
    "coalesce(s.raw_id, '')",
    "contains(f.name, '_L_ALL_') AND ends_with(f.name, '.fastq.gz')",
)

FASTQ_FILES_BY_SAMPLE = f"""
WITH {CATALOG_CTE}
SELECT job_id, run_name, sample_id, sample_name, project, files FROM by_sample_files
"""

UNDETERMINED_FILES = f"""
WITH {CATALOG_CTE}
SELECT job_id, run_name, path, size FROM undetermined
"""

LANE_MERGE_PLAN = f"""
WITH {CATALOG_CTE}
SELECT job_id, run_name, kind, sample_id, sample_name, project, target, sources FROM plan
"""

MERGE_LANE_FILES = f"""
WITH {CATALOG_CTE},
sizes AS (SELECT path, max(coalesce(size, 0)) AS bytes FROM listed_files GROUP BY path),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY target ORDER BY job_id NULLS FIRST, run_name NULLS FIRST, kind NULLS FIRST, project NULLS FIRST,
                                     sample_id NULLS FIRST, sample_name NULLS FIRST) AS place
    FROM plan
)
SELECT job_id, run_name, kind, sample_id, sample_name, project, target, sources,
       coalesce((SELECT sum(s.bytes) FROM sizes s WHERE list_contains(ranked.sources, s.path)), 0)::BIGINT AS bytes,
       target IS NOT NULL AND place = 1 AND target NOT IN (SELECT path FROM file_entries) AS status
FROM ranked
"""

SAMPLES_MISSING_OUTPUTS = f"""
WITH {CATALOG_CTE}
SELECT DISTINCT b.job_id, b.run_name, b.sample_id, b.sample_name, b.project,
       CASE WHEN f.files IS NULL THEN 'no_folder' ELSE 'no_files' END AS status
FROM by_sample b
LEFT JOIN by_sample_files f ON f.job_id = b.job_id AND f.run_name = b.run_name
     AND f.sample_id = b.sample_id AND f.sample_name = b.sample_name AND f.project = b.project
WHERE f.files IS NULL OR len(f.files) = 0
"""

ORPHAN_OUTPUT_FOLDERS = f"""
WITH {CATALOG_CTE},
candidates AS (
    SELECT DISTINCT d.job_id, r.run_name, d.path,
           split_part(substr(d.path, length(r.root) + 2), '/', 1) AS a,
           split_part(substr(d.path, length(r.root) + 2), '/', 2) AS b
    FROM file_entries d JOIN roots r ON d.job_id = r.job_id AND starts_with(d.path, r.root || '/')
    WHERE d.is_dir AND len(string_split(substr(d.path, length(r.root) + 2), '/')) = 2
)
SELECT DISTINCT c.job_id, c.run_name, c.path FROM candidates c
WHERE NOT (c.a = 'Reports' AND c.b = 'html')
  AND NOT EXISTS (SELECT 1 FROM sample_ids s
                  WHERE s.job_id = c.job_id AND s.project = c.a AND s.sample_id = c.b)
"""

RUNS_WITHOUT_OUTPUTS = f"""
WITH {RUNS_CTE}
SELECT DISTINCT r.job_id, r.run_name FROM runs r JOIN job_requests j USING (job_id)
WHERE j.source_kind = 'raw'
  AND NOT EXISTS (SELECT 1 FROM file_entries e WHERE e.job_id = r.job_id AND e.is_dir
                  AND e.path = j.output_dir || '/fastqFiles/' || r.run_name)
"""

STORAGE_BY_PROJECT_ROLLUP = """
WITH files AS (
    SELECT DISTINCT ON (e.entry_id) e.*, string_split(substr(e.path, length(j.output_dir || '/fastqFiles/') + 1), '/') AS rest
    FROM file_entries e JOIN job_requests j USING (job_id)
    WHERE NOT e.is_dir AND ends_with(e.name, '.fastq.gz') AND starts_with(e.path, j.output_dir || '/fastqFiles/')
),
kept AS (
    SELECT CASE WHEN len(rest) = 2 THEN '' ELSE rest[2] END AS project,
           date_trunc('month', timezone('UTC', modified_at))::DATE AS month, size
    FROM files WHERE len(rest) >= 2
)
SELECT project, month, count(*) AS files, sum(coalesce(size, 0))::BIGINT AS bytes
FROM kept GROUP BY ROLLUP (project, month)
"""

PAIR_READ_FILES = f"""
WITH {CATALOG_CTE},
files AS (
    SELECT job_id, run_name, sample_id, sample_name, project, unnest(files) AS path FROM by_sample_files
),
mates AS (
    SELECT *, regexp_extract(path, '_R([12])_[0-9]+\\.fastq\\.gz$', 1) AS read,
           regexp_replace(regexp_extract(path, '[^/]*$'), '_R[12]_([0-9]+\\.fastq\\.gz)$', '_\\1') AS unit
    FROM files
),
pairs AS (
    SELECT job_id, run_name, sample_id, sample_name, project, unit,
           max(path) FILTER (WHERE read = '1') AS fastq_1, max(path) FILTER (WHERE read = '2') AS fastq_2
    FROM mates WHERE read <> '' GROUP BY ALL
)
SELECT *, fastq_1 IS NOT NULL
          AND (fastq_2 IS NOT NULL OR count(fastq_2) OVER (PARTITION BY job_id, run_name) = 0) AS complete
FROM pairs
"""

MATCH_ORPHAN_FOLDERS = f"""
WITH orphans AS ({ORPHAN_OUTPUT_FOLDERS}),
sheet AS (
    WITH {SAMPLE_ROWS_CTE}
    SELECT job_id, row_no, coalesce(max(value) FILTER (name = 'Sample_ID'), '') AS sample_id,
           coalesce(max(value) FILTER (name = 'Sample_Project'), '') AS project
    FROM sample_cells GROUP BY job_id, row_no
),
pairs AS (
    SELECT o.path, levenshtein(regexp_extract(o.path, '[^/]*/[^/]*$'), s.project || '/' || s.sample_id)::INTEGER AS distance, s.*
    FROM orphans o JOIN sheet s ON s.job_id = o.job_id JOIN job_requests j ON j.job_id = o.job_id
    WHERE NOT EXISTS (
        SELECT 1 FROM file_entries e WHERE e.job_id = o.job_id AND e.is_dir AND e.path = concat_ws(
            '/', j.output_dir || '/fastqFiles/' || o.run_name, nullif(s.project, ''), nullif(s.sample_id, '')))
),
best AS (SELECT DISTINCT ON (path) * FROM pairs ORDER BY path, distance, row_no)
SELECT o.job_id, o.run_name, o.path, b.row_no AS sample_no, b.sample_id, b.project, b.distance
FROM orphans o LEFT JOIN best b ON b.path = o.path
"""
