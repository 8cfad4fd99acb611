"""DuckDB statements that state what the sheet jobs return.

Each constant is a complete query over the facility tables registered as views
under their own names.  The tests run them next to the Spark jobs and compare
the rows; they are deliberately plain (window functions, no shortcuts).
"""

from __future__ import annotations

# The chosen sheet of every job: tier 1 names hold 'sample' and 'sheet' in any
# case, tier 2 names end in 'csv'; smallest name, then file_id, within a tier.
CHOSEN_SHEETS_CTE = """
sheet_candidates AS (
    SELECT job_id, file_id, name, content,
           CASE WHEN lower(name) LIKE '%sample%' AND lower(name) LIKE '%sheet%' THEN 1
                WHEN name LIKE '%csv' THEN 2 END AS tier
    FROM meta_files
),
sheet_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY tier, name, file_id) AS rn
    FROM sheet_candidates WHERE tier IS NOT NULL
),
chosen AS (
    SELECT j.job_id, r.file_id, r.name, r.content
    FROM job_requests j LEFT JOIN sheet_ranked r ON r.job_id = j.job_id AND r.rn = 1
)"""

# Kept and trimmed lines with their section.
SHEET_LINES_CTE = CHOSEN_SHEETS_CTE + """,
physical AS (
    SELECT job_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS raw
    FROM (
        SELECT job_id,
               regexp_split_to_array(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS parts
        FROM chosen WHERE content IS NOT NULL
    )
),
trimmed AS (
    SELECT job_id, line_no::INTEGER AS line_no,
           regexp_replace(raw, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS line
    FROM physical WHERE length(raw) > 1
),
ranked_lines AS (
    SELECT *, CASE line WHEN '[Header]' THEN 1 WHEN '[Reads]' THEN 2
                        WHEN '[Settings]' THEN 3 WHEN '[Data]' THEN 4 ELSE 0 END AS rank
    FROM trimmed
),
with_prev AS (
    SELECT *, coalesce(max(rank) OVER (PARTITION BY job_id ORDER BY line_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev_rank
    FROM ranked_lines
),
lines AS (
    SELECT job_id, line_no,
           ['none', 'header', 'reads', 'settings', 'data'][prev_rank + 1] AS section, line
    FROM with_prev WHERE rank <= prev_rank
),
fielded AS (
    SELECT *, CASE WHEN line = '' THEN ['']
                   WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM lines
)"""

SAMPLE_ROWS_CTE = SHEET_LINES_CTE + """,
data_lines AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY line_no) AS data_rank
    FROM fielded WHERE section = 'data'
),
names AS (SELECT job_id, f AS names FROM data_lines WHERE data_rank = 1),
candidate_rows AS (
    SELECT d.job_id, d.line_no, d.line, d.f, n.names
    FROM data_lines d JOIN names n USING (job_id) WHERE d.data_rank > 1
),
accepted AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY line_no)::INTEGER AS row_no
    FROM candidate_rows WHERE len(f) <= len(names)
),
cells AS (
    SELECT job_id, row_no, line_no, names, f, generate_subscripts(names, 1) AS pos, unnest(names) AS name
    FROM accepted
),
cell_values AS (
    SELECT job_id, row_no, line_no, name, pos,
           CASE WHEN pos <= len(f)
                THEN regexp_replace(f[pos], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') ELSE '' END AS value,
           CASE WHEN pos <= len(f) THEN f[pos] ELSE '' END AS raw_value,
           max(pos) OVER (PARTITION BY job_id, row_no, name) AS last_pos
    FROM cells
),
sample_cells AS (SELECT * FROM cell_values WHERE pos = last_pos)"""

SELECT_SAMPLE_SHEET = f"""
WITH {CHOSEN_SHEETS_CTE}
SELECT job_id, file_id, name FROM chosen
"""

SHEET_LINES = f"""
WITH {SHEET_LINES_CTE}
SELECT job_id, line_no, section, line FROM lines
"""


def _pairs(section: str) -> str:
    return f"""
WITH {SHEET_LINES_CTE}
SELECT job_id, f[1] AS key, arg_max(f[2], line_no) AS value
FROM fielded WHERE section = '{section}' AND len(f) = 2
GROUP BY job_id, f[1]
"""


SHEET_HEADER = _pairs("header")
SHEET_SETTINGS = _pairs("settings")

SHEET_READS = f"""
WITH {SHEET_LINES_CTE}
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY line_no)::INTEGER AS read_no,
       TRY_CAST(line AS INTEGER) AS cycles
FROM lines
WHERE section = 'reads' AND regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
"""

SHEET_SAMPLES = f"""
WITH {SAMPLE_ROWS_CTE}
SELECT a.job_id, a.row_no, a.line_no::INTEGER AS line_no,
       coalesce((SELECT map_from_entries(list({{'key': c.name, 'value': c.value}} ORDER BY c.pos))
                 FROM sample_cells c WHERE c.job_id = a.job_id AND c.row_no = a.row_no),
                MAP {{}}::MAP(VARCHAR, VARCHAR)) AS fields
FROM accepted a
"""

SHEET_REJECTS = f"""
WITH {SAMPLE_ROWS_CTE}
SELECT job_id, line_no, 'bad_integer' AS reason, line FROM lines
WHERE section = 'reads' AND NOT (regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL)
UNION ALL
SELECT job_id, line_no, 'long_row', line FROM candidate_rows WHERE len(f) > len(names)
UNION ALL
SELECT job_id, line_no, 'no_section', line FROM lines WHERE section = 'none'
"""

SAMPLE_INFOS = f"""
WITH {SAMPLE_ROWS_CTE},
identity AS (
    SELECT job_id, row_no,
           max(CASE WHEN name = 'Sample_ID' THEN value END) AS sample_id,
           max(CASE WHEN name = 'Sample_Name' THEN value END) AS sample_name,
           max(CASE WHEN name = 'Sample_Project' THEN value END) AS project
    FROM sample_cells GROUP BY job_id, row_no
)
SELECT DISTINCT job_id, sample_id, sample_name, project FROM identity
WHERE sample_id IS NOT NULL AND sample_name IS NOT NULL AND project IS NOT NULL
"""

RESOLVE_OPTIONS = f"""
WITH {CHOSEN_SHEETS_CTE}
SELECT j.job_id,
       c.file_id IS NOT NULL AS has_sheet,
       coalesce(j.params['barcodeMismatches'], '1') AS mismatches,
       CASE WHEN c.file_id IS NULL THEN '' ELSE coalesce(j.params['bases-mask'], '') END AS bases_mask,
       CASE WHEN c.file_id IS NULL THEN false
            ELSE NOT map_contains(j.params, 'CreateFastqForIndexReads')
                 OR coalesce(j.params['CreateFastqForIndexReads'] = 'true', false) END AS index_reads
FROM job_requests j JOIN chosen c USING (job_id)
"""

# Sample values per accepted row (trimmed), with the data header of the sheet.
_ROW_VALUES_CTE = SAMPLE_ROWS_CTE + """,
row_values AS (
    SELECT a.job_id, a.row_no, a.names,
           max(CASE WHEN c.name = 'Sample_ID' THEN c.value END) AS sample_id,
           max(CASE WHEN c.name = 'index' THEN c.value END) AS i1,
           max(CASE WHEN c.name = 'index2' THEN c.value END) AS i2
    FROM accepted a LEFT JOIN sample_cells c ON c.job_id = a.job_id AND c.row_no = a.row_no
    GROUP BY a.job_id, a.row_no, a.names
)"""

VALIDATE_SAMPLE_SHEETS = f"""
WITH {_ROW_VALUES_CTE},
index_cycles AS (
    SELECT job_id,
           list_filter(list_transform(read_cycles, lambda c, i: CASE WHEN index_read[i] THEN c END),
                       lambda x: x IS NOT NULL) AS ic
    FROM run_folders WHERE read_cycles IS NOT NULL AND index_read IS NOT NULL
),
issues AS (
    SELECT job_id, 'no_sheet' AS issue, '' AS detail FROM chosen WHERE file_id IS NULL
    UNION ALL
    SELECT job_id, 'no_samples', '' FROM chosen c
    WHERE file_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.job_id = c.job_id)
    UNION ALL
    SELECT c.job_id, 'missing_column', col
    FROM chosen c LEFT JOIN names n USING (job_id),
         (SELECT unnest(['Sample_ID', 'Sample_Name', 'Sample_Project', 'index']) AS col) req
    WHERE c.file_id IS NOT NULL AND NOT list_contains(coalesce(n.names, []::VARCHAR[]), req.col)
    UNION ALL
    SELECT job_id, 'duplicate_sample_id', sample_id FROM row_values
    WHERE sample_id IS NOT NULL GROUP BY job_id, sample_id HAVING count(*) >= 2
    UNION ALL
    SELECT job_id, 'duplicate_barcode', barcode FROM (
        SELECT job_id, sample_id,
               CASE WHEN list_contains(names, 'index2') THEN i1 || '+' || i2 ELSE i1 END AS barcode
        FROM row_values WHERE i1 IS NOT NULL
    ) GROUP BY job_id, barcode HAVING count(DISTINCT coalesce(sample_id, chr(0))) >= 2
    UNION ALL
    SELECT job_id, 'bad_barcode', v FROM (
        SELECT job_id, i1 AS v FROM row_values UNION ALL SELECT job_id, i2 FROM row_values
    ) WHERE v IS NOT NULL AND v <> '' AND NOT regexp_full_match(v, '[ACGT]+')
    UNION ALL
    SELECT r.job_id, 'barcode_too_long', r.v FROM (
        SELECT job_id, 1 AS k, i1 AS v FROM row_values UNION ALL SELECT job_id, 2, i2 FROM row_values
    ) r JOIN index_cycles x ON x.job_id = r.job_id
    WHERE r.v IS NOT NULL AND r.v <> '' AND length(r.v) > x.ic[r.k]
)
SELECT DISTINCT job_id, issue, detail FROM issues WHERE job_id IN (SELECT job_id FROM job_requests)
"""

INGEST_SAMPLE_SHEETS = f"""
WITH {SAMPLE_ROWS_CTE},
pairs AS (
    SELECT job_id, section, f[1] AS key, arg_max(f[2], line_no) AS value
    FROM fielded WHERE section IN ('header', 'settings') AND len(f) = 2 GROUP BY job_id, section, f[1]
),
reads AS (
    SELECT job_id, list(TRY_CAST(line AS INTEGER) ORDER BY line_no) AS reads
    FROM lines WHERE section = 'reads' AND regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
    GROUP BY job_id
),
sample_maps AS (
    SELECT a.job_id, a.row_no,
           coalesce((SELECT map_from_entries(list({{'key': c.name, 'value': c.value}} ORDER BY c.pos))
                     FROM sample_cells c WHERE c.job_id = a.job_id AND c.row_no = a.row_no),
                    MAP {{}}::MAP(VARCHAR, VARCHAR)) AS fields
    FROM accepted a
),
rejects AS (
    SELECT job_id, count(*)::INTEGER AS n FROM (
        SELECT job_id FROM lines WHERE section = 'reads'
            AND NOT (regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL)
        UNION ALL SELECT job_id FROM candidate_rows WHERE len(f) > len(names)
        UNION ALL SELECT job_id FROM lines WHERE section = 'none'
    ) GROUP BY job_id
)
SELECT j.job_id, c.name AS sheet_name,
       coalesce((SELECT map_from_entries(list({{'key': p.key, 'value': p.value}}))
                 FROM pairs p WHERE p.job_id = j.job_id AND p.section = 'header'),
                MAP {{}}::MAP(VARCHAR, VARCHAR)) AS header,
       coalesce(r.reads, []::INTEGER[]) AS reads,
       coalesce((SELECT map_from_entries(list({{'key': p.key, 'value': p.value}}))
                 FROM pairs p WHERE p.job_id = j.job_id AND p.section = 'settings'),
                MAP {{}}::MAP(VARCHAR, VARCHAR)) AS settings,
       coalesce(n.names, []::VARCHAR[]) AS data_headers,
       coalesce((SELECT list(s.fields ORDER BY s.row_no) FROM sample_maps s WHERE s.job_id = j.job_id),
                []::MAP(VARCHAR, VARCHAR)[]) AS samples,
       coalesce(x.n, 0)::INTEGER AS rejects
FROM job_requests j
JOIN chosen c USING (job_id)
LEFT JOIN reads r USING (job_id)
LEFT JOIN names n USING (job_id)
LEFT JOIN rejects x USING (job_id)
"""
