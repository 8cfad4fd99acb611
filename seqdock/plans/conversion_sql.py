"""DuckDB statements that state what the conversion jobs and their reports return.

The bases mask is parsed token by token with window sums, and demultiplexing
compares every cluster with every sample of its job, position by position.
That is a brute force on purpose: it is the definition, not the plan.
Same conventions as :mod:`seqdock.plans.sheet_sql`.
"""

from __future__ import annotations

from seqdock.plans.sheet_sql import SAMPLE_ROWS_CTE

TRIM = "regexp_replace({}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _trim(expr: str) -> str:
    return TRIM.format(expr)


# Options, sample rows with their barcodes, per-run segment layouts and the
# segments of every cluster.
SEGMENTS_CTE = SAMPLE_ROWS_CTE + f""",
options AS (
    SELECT j.job_id, c.file_id IS NOT NULL AS has_sheet,
           coalesce(j.params['barcodeMismatches'], '1') AS mismatches,
           CASE WHEN c.file_id IS NULL THEN '' ELSE coalesce(j.params['bases-mask'], '') END AS bases_mask,
           CASE WHEN c.file_id IS NULL THEN false
                ELSE NOT map_contains(j.params, 'CreateFastqForIndexReads')
                     OR coalesce(j.params['CreateFastqForIndexReads'] = 'true', false) END AS index_reads
    FROM job_requests j JOIN chosen c USING (job_id)
),
sample_vals AS (
    SELECT a.job_id, a.row_no,
           max(CASE WHEN c.name = 'Sample_ID' THEN c.value END) AS sample_id,
           max(CASE WHEN c.name = 'Sample_Name' THEN c.value END) AS sample_name,
           max(CASE WHEN c.name = 'Sample_Project' THEN c.value END) AS project,
           coalesce(max(CASE WHEN c.name = 'index' THEN c.value END), '') AS bc1,
           coalesce(max(CASE WHEN c.name = 'index2' THEN c.value END), '') AS bc2
    FROM accepted a LEFT JOIN sample_cells c ON c.job_id = a.job_id AND c.row_no = a.row_no
    GROUP BY a.job_id, a.row_no
),
first_lens AS (
    SELECT job_id,
           arg_min(length(bc1), row_no) FILTER (WHERE bc1 <> '') AS l1,
           arg_min(length(bc2), row_no) FILTER (WHERE bc2 <> '') AS l2
    FROM sample_vals GROUP BY job_id
),
run_masks AS (
    SELECT f.run_name, f.job_id, f.read_cycles, o.mismatches, o.index_reads,
           CASE WHEN {_trim('o.bases_mask')} <> '' THEN {_trim('o.bases_mask')}
                ELSE array_to_string(list_transform(f.read_cycles, lambda c, i:
                    CASE WHEN NOT coalesce(f.index_read[i], false) THEN 'Y*'
                         WHEN (CASE len(list_filter(f.index_read[1:i], lambda x: x))
                                   WHEN 1 THEN fl.l1 WHEN 2 THEN fl.l2 END) > 0
                         THEN 'I' || least(CASE len(list_filter(f.index_read[1:i], lambda x: x))
                                               WHEN 1 THEN fl.l1 WHEN 2 THEN fl.l2 END, c) || 'N*'
                         ELSE 'I*' END), ',') END AS mask
    FROM run_folders f
    JOIN job_requests j ON j.job_id = f.job_id AND j.source_kind = 'raw'
    JOIN options o ON o.job_id = f.job_id
    LEFT JOIN first_lens fl ON fl.job_id = f.job_id
    WHERE f.read_cycles IS NOT NULL
),
mask_elements AS (
    SELECT run_name, read_cycles, len(string_split(mask, ',')) = len(read_cycles) AS count_ok,
           generate_subscripts(string_split(mask, ','), 1) AS read_no, unnest(string_split(mask, ',')) AS el
    FROM run_masks
),
element_info AS (
    SELECT run_name, count_ok, read_no, el,
           read_cycles[read_no] AS c,
           coalesce(list_sum(read_cycles[1:read_no - 1]), 0) AS base_offset,
           regexp_full_match(el, '([YINyin]([0-9]+|\\*)?)*') AS el_ok,
           regexp_extract_all(el, '[YINyin](?:[0-9]+|\\*)?') AS tokens
    FROM mask_elements
),
tokens AS (
    SELECT run_name, count_ok, read_no, el_ok, c, base_offset,
           generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS token
    FROM element_info
),
token_sizes AS (
    SELECT *, upper(token[1]) AS letter, token[2:] = '*' AS star,
           CASE WHEN token[2:] = '*' THEN 0 WHEN token[2:] = '' THEN 1 ELSE token[2:]::BIGINT END AS fixed
    FROM tokens
),
token_pos AS (
    SELECT *,
           coalesce(sum(fixed) OVER w_before, 0) AS fixed_before,
           coalesce(bool_or(star) OVER w_before, false) AS star_before,
           min(CASE WHEN star THEN token_no END) OVER w_all AS first_star
    FROM token_sizes
    WINDOW w_before AS (PARTITION BY run_name, read_no ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           w_all AS (PARTITION BY run_name, read_no)
),
token_ranges AS (
    SELECT t.*,
           CASE WHEN NOT t.star_before THEN t.fixed_before
                ELSE t.c + t.fixed_before - (SELECT coalesce(sum(u.fixed), 0) FROM token_sizes u
                                             WHERE u.run_name = t.run_name AND u.read_no = t.read_no
                                               AND u.token_no < t.first_star) END AS pos
    FROM token_pos t
),
token_checked AS (
    SELECT *, CASE WHEN star THEN greatest(c - pos, 0) ELSE fixed END AS n,
           CASE WHEN star THEN pos <= c ELSE pos + fixed <= c END AS fits
    FROM token_ranges
),
run_ok AS (
    SELECT e.run_name,
           bool_and(e.count_ok AND e.el_ok) AND coalesce(bool_and(t.ok), true) AS ok
    FROM element_info e
    LEFT JOIN (SELECT run_name, read_no, bool_and(fits) AS ok FROM token_checked GROUP BY ALL) t
           ON t.run_name = e.run_name AND t.read_no = e.read_no
    GROUP BY e.run_name
),
run_segments AS (
    SELECT t.run_name, t.read_no,
           CASE WHEN bool_and(t.letter = 'I') THEN 'index' ELSE 'read' END AS kind,
           list({{'start': t.base_offset + t.pos + 1, 'len': t.n}} ORDER BY t.token_no) AS ranges
    FROM token_checked t JOIN run_ok r ON r.run_name = t.run_name AND r.ok
    WHERE t.letter IN ('Y', 'I') AND t.n > 0
    GROUP BY t.run_name, t.read_no
),
valid_runs AS (
    SELECT m.* FROM run_masks m JOIN run_ok r ON r.run_name = m.run_name AND r.ok
),
segments AS (
    SELECT c.cluster_id, c.run_name, v.job_id, c.lane, c.tile, c.x, c.y, c.passed_filter,
           s.read_no, s.kind,
           array_to_string(list_transform(s.ranges, lambda r: substr(c.bases, r.start::INTEGER, r.len::INTEGER)), '') AS seq,
           CASE WHEN c.quals IS NOT NULL THEN
               array_to_string(list_transform(s.ranges, lambda r: substr(c.quals, r.start::INTEGER, r.len::INTEGER)), '')
           END AS qual
    FROM clusters c
    JOIN valid_runs v ON v.run_name = c.run_name
    JOIN run_segments s ON s.run_name = c.run_name
    WHERE length(c.bases) = list_sum(v.read_cycles)
)"""


def _distance(seq: str, barcode: str) -> str:
    return (
        f"len(list_filter(range(1, length({barcode}) + 1), lambda i: i > length({seq}) "
        f"OR substr({seq}, i::INTEGER, 1) = 'N' OR substr({seq}, i::INTEGER, 1) <> substr({barcode}, i::INTEGER, 1)))"
    )


def _hamming(a: str, b: str) -> str:
    return f"len(list_filter(range(1, length({a}) + 1), lambda i: substr({a}, i::INTEGER, 1) <> substr({b}, i::INTEGER, 1)))"


def demux_cte(fixed_level: int | None = None) -> str:
    """Adds ``levels``, ``dsamples``, ``considered`` and ``demux`` to the segment CTEs."""
    level = (
        f"{fixed_level}"
        if fixed_level is not None
        else f"CASE WHEN {_trim('o.mismatches')} IN ('0', '1', '2') THEN {_trim('o.mismatches')}::INTEGER END"
    )
    d1 = _distance("coalesce(c.idx[1], '')", "s.bc1")
    d2 = _distance("coalesce(c.idx[2], '')", "s.bc2")
    return SEGMENTS_CTE + f""",
levels AS (SELECT o.job_id, {level} AS m FROM options o),
dsamples AS (
    SELECT job_id, min(row_no) AS sample_no, sample_id, bc1, bc2,
           arg_min(sample_name, row_no) AS sample_name, arg_min(project, row_no) AS project
    FROM sample_vals GROUP BY job_id, sample_id, bc1, bc2
),
considered AS (
    SELECT g.cluster_id, g.job_id, g.run_name, g.lane, l.m,
           list(g.seq ORDER BY g.read_no) FILTER (WHERE g.kind = 'index') AS idx
    FROM segments g JOIN levels l ON l.job_id = g.job_id
    WHERE g.passed_filter IS NOT false AND l.m IS NOT NULL
    GROUP BY g.cluster_id, g.job_id, g.run_name, g.lane, l.m
),
matches AS (
    SELECT c.cluster_id, s.sample_no, s.sample_id, s.sample_name, s.project,
           (CASE WHEN s.bc1 = '' THEN 0 ELSE {d1} END) + (CASE WHEN s.bc2 = '' THEN 0 ELSE {d2} END) AS distance
    FROM considered c JOIN dsamples s ON s.job_id = c.job_id
    WHERE (s.bc1 <> '' OR s.bc2 <> '')
      AND (s.bc1 = '' OR {d1} <= c.m)
      AND (s.bc2 = '' OR {d2} <= c.m)
),
single AS (
    SELECT cluster_id, any_value(sample_no) AS sample_no, any_value(sample_id) AS sample_id,
           any_value(sample_name) AS sample_name, any_value(project) AS project, any_value(distance) AS distance
    FROM matches GROUP BY cluster_id HAVING count(*) = 1
),
demux AS (
    SELECT c.cluster_id, c.job_id, c.run_name, c.lane, coalesce(s.sample_no, 0)::INTEGER AS sample_no,
           s.sample_id, s.sample_name, s.project, s.distance::INTEGER AS distance, c.idx
    FROM considered c LEFT JOIN single s USING (cluster_id)
)"""


DEMUX_CTE = demux_cte()

APPLY_BASES_MASK = f"""
WITH {SEGMENTS_CTE}
SELECT cluster_id, run_name, read_no::INTEGER AS read_no, kind, seq, qual FROM segments
"""

DEMULTIPLEX = f"""
WITH {DEMUX_CTE}
SELECT cluster_id, job_id, run_name, lane, sample_no, sample_id, sample_name, project, distance FROM demux
"""

SAMPLE_READ_COUNTS = f"""
WITH {demux_cte(fixed_level=1)}
SELECT job_id, run_name, sample_no, any_value(sample_id) AS sample_id, count(*) AS reads
FROM demux GROUP BY job_id, run_name, sample_no
"""

INDEX_MISMATCH_PROFILE = f"""
WITH {DEMUX_CTE}
SELECT job_id, run_name, sample_no,
       count(*) FILTER (WHERE distance = 0) AS zero, count(*) FILTER (WHERE distance = 1) AS one,
       count(*) FILTER (WHERE distance = 2) AS two, count(*) FILTER (WHERE distance > 2) AS more
FROM demux WHERE sample_no > 0 GROUP BY job_id, run_name, sample_no
"""

DEMUX_REPORT = f"""
WITH {DEMUX_CTE},
yields AS (
    SELECT d.*, coalesce((SELECT sum(length(g.seq)) FROM segments g
                          WHERE g.cluster_id = d.cluster_id AND g.kind = 'read'), 0) AS bases
    FROM demux d
),
grouped AS (
    SELECT job_id, run_name, sample_no, lane, count(*) AS clusters, sum(bases)::BIGINT AS yield_bases,
           count(*) FILTER (WHERE sample_no > 0 AND distance = 0) AS perfect,
           count(*) FILTER (WHERE sample_no > 0) AS assigned
    FROM yields
    GROUP BY GROUPING SETS ((job_id, run_name, sample_no, lane), (job_id, run_name, sample_no), (job_id, run_name))
)
SELECT job_id, run_name, sample_no, lane, clusters, yield_bases, perfect,
       CASE WHEN assigned > 0 THEN 100.0 * perfect / assigned END AS perfect_pct
FROM grouped
"""

UNDETERMINED_BARCODES_TOP = f"""
WITH {DEMUX_CTE},
counts AS (
    SELECT run_name, coalesce(array_to_string(idx, '+'), '') AS barcode, count(*) AS clusters
    FROM demux WHERE sample_no = 0 GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY clusters DESC, barcode) AS rank FROM counts
)
SELECT run_name, rank::INTEGER AS rank, barcode, clusters FROM ranked WHERE rank <= 20
"""

LANE_BALANCE = f"""
WITH {DEMUX_CTE},
runs AS (
    SELECT job_id, run_name, count(*) AS all_clusters, count(*) FILTER (WHERE sample_no = 0) AS und
    FROM demux GROUP BY ALL
),
grid AS (
    SELECT r.job_id, r.run_name, s.sample_no,
           (SELECT count(*) FROM demux d WHERE d.run_name = r.run_name AND d.job_id = r.job_id
                                           AND d.sample_no = s.sample_no) AS n
    FROM runs r JOIN dsamples s ON s.job_id = r.job_id
),
stats AS (
    SELECT job_id, run_name, count(*)::INTEGER AS samples, min(n)::BIGINT AS min_reads, max(n)::BIGINT AS max_reads,
           avg(n) AS mean_reads, stddev_pop(n) AS sd
    FROM grid GROUP BY ALL
)
SELECT s.job_id, s.run_name, s.samples, s.min_reads, s.max_reads, s.mean_reads,
       CASE WHEN s.mean_reads <> 0 THEN s.sd / s.mean_reads END AS cv,
       100.0 * r.und / r.all_clusters AS undetermined_pct
FROM stats s JOIN runs r USING (job_id, run_name)
"""

GC_CONTENT_BY_SAMPLE = f"""
WITH {DEMUX_CTE},
reads AS (
    SELECT d.job_id, d.run_name, d.sample_no, g.seq
    FROM demux d LEFT JOIN segments g ON g.cluster_id = d.cluster_id AND g.kind = 'read'
),
counts AS (
    SELECT job_id, run_name, sample_no,
           sum(length(regexp_replace(coalesce(seq, ''), '[^ACGT]', '', 'g')))::BIGINT AS bases,
           sum(length(regexp_replace(coalesce(seq, ''), '[^GC]', '', 'g'))) AS gc
    FROM reads GROUP BY ALL
)
SELECT job_id, run_name, sample_no, bases, CASE WHEN bases > 0 THEN 100.0 * gc / bases END AS gc_pct FROM counts
"""

FIRST_READS_CTE = DEMUX_CTE + """,
first_reads AS (
    SELECT d.job_id, d.run_name, d.sample_no, d.cluster_id,
           (SELECT arg_min(g.seq, g.read_no) FROM segments g
            WHERE g.cluster_id = d.cluster_id AND g.kind = 'read') AS sequence
    FROM demux d
)"""

DUPLICATE_READ_RATE = f"""
WITH {FIRST_READS_CTE}
SELECT job_id, run_name, sample_no, count(*) AS reads, count(DISTINCT sequence) AS "distinct",
       100.0 * (1 - count(DISTINCT sequence) / count(*)) AS dup_pct
FROM first_reads WHERE sequence IS NOT NULL GROUP BY ALL
"""

OVERREPRESENTED_SEQUENCES = f"""
WITH {FIRST_READS_CTE},
counts AS (
    SELECT job_id, run_name, sample_no, sequence, count(*) AS count,
           sum(count(*)) OVER (PARTITION BY job_id, run_name, sample_no) AS reads
    FROM first_reads WHERE sequence IS NOT NULL GROUP BY job_id, run_name, sample_no, sequence
)
SELECT job_id, run_name, sample_no, sequence, count, 100.0 * count / reads AS pct
FROM counts WHERE count >= 2 AND count > 0.001 * reads
"""

MEAN_QUALITY_BY_SAMPLE = f"""
WITH {DEMUX_CTE},
calls AS (
    SELECT d.job_id, d.run_name, d.sample_no, ascii(substr(g.qual, i::INTEGER, 1)) - 33 AS q
    FROM demux d JOIN segments g ON g.cluster_id = d.cluster_id AND g.kind = 'read' AND g.qual IS NOT NULL,
         range(1, length(g.qual) + 1) t(i)
),
per AS (
    SELECT job_id, run_name, sample_no, count(*)::BIGINT AS bases, avg(q) AS mean_quality,
           100.0 * count(*) FILTER (WHERE q >= 30) / count(*) AS q30_pct
    FROM calls GROUP BY ALL
)
SELECT job_id, run_name, sample_no, bases, mean_quality, q30_pct FROM per
"""

ADAPTER_CONTENT = f"""
WITH {DEMUX_CTE},
settings AS (
    SELECT job_id, f[1] AS key, arg_max(f[2], line_no) AS value
    FROM fielded WHERE section = 'settings' AND len(f) = 2 GROUP BY job_id, f[1]
),
adapters AS (
    SELECT job_id,
           max(CASE WHEN key = 'Adapter' THEN {_trim('value')} END) AS a1,
           max(CASE WHEN key = 'AdapterRead2' THEN {_trim('value')} END) AS a2
    FROM settings GROUP BY job_id
),
read_segs AS (
    SELECT d.job_id, d.run_name, d.sample_no, g.read_no, g.seq,
           row_number() OVER (PARTITION BY d.cluster_id ORDER BY g.read_no) AS ordinal
    FROM demux d JOIN segments g ON g.cluster_id = d.cluster_id AND g.kind = 'read'
)
SELECT r.job_id, r.run_name, r.sample_no, r.read_no::INTEGER AS read_no, count(*) AS reads,
       count(*) FILTER (WHERE contains(r.seq, CASE WHEN r.ordinal = 1 THEN a.a1
                                                   WHEN coalesce(a.a2, '') <> '' THEN a.a2 ELSE a.a1 END))
           AS with_adapter,
       100.0 * count(*) FILTER (WHERE contains(r.seq, CASE WHEN r.ordinal = 1 THEN a.a1
                                                          WHEN coalesce(a.a2, '') <> '' THEN a.a2 ELSE a.a1 END))
           / count(*) AS pct
FROM read_segs r JOIN adapters a ON a.job_id = r.job_id AND coalesce(a.a1, '') <> ''
GROUP BY r.job_id, r.run_name, r.sample_no, r.read_no
"""

INDEX_HOPPING_PAIRS = f"""
WITH {DEMUX_CTE}
SELECT d.job_id, d.run_name, a.sample_no AS sample_a, b.sample_no AS sample_b, count(*) AS clusters
FROM demux d
JOIN dsamples a ON a.job_id = d.job_id AND a.bc1 <> '' AND d.idx[1][1:length(a.bc1)] = a.bc1
                AND length(d.idx[1]) >= length(a.bc1)
JOIN dsamples b ON b.job_id = d.job_id AND b.bc2 <> '' AND d.idx[2][1:length(b.bc2)] = b.bc2
                AND length(d.idx[2]) >= length(b.bc2)
WHERE d.sample_no = 0 AND len(d.idx) >= 2 AND a.sample_no <> b.sample_no
GROUP BY ALL
"""

BARCODE_COLLISIONS = f"""
WITH {DEMUX_CTE}
SELECT a.job_id, a.sample_no AS row_a, b.sample_no AS row_b, a.sample_id AS sample_a, b.sample_id AS sample_b,
       ({_hamming("a.bc1", "b.bc1")}
        + CASE WHEN a.bc2 <> '' AND b.bc2 <> '' THEN {_hamming("a.bc2", "b.bc2")} ELSE 0 END)::INTEGER AS distance
FROM dsamples a
JOIN dsamples b ON a.job_id = b.job_id AND a.sample_no < b.sample_no
JOIN levels l ON l.job_id = a.job_id AND l.m IS NOT NULL
WHERE length(a.bc1) = length(b.bc1) AND {_hamming("a.bc1", "b.bc1")} <= 2 * l.m
  AND (a.bc2 = '' OR b.bc2 = ''
       OR (length(a.bc2) = length(b.bc2) AND {_hamming("a.bc2", "b.bc2")} <= 2 * l.m))
"""

FASTQ_RECORDS = f"""
WITH {DEMUX_CTE},
numbered AS (
    SELECT g.*, row_number() OVER (PARTITION BY g.cluster_id, g.kind ORDER BY g.read_no) AS n
    FROM segments g
)
SELECT d.cluster_id, d.job_id, d.run_name, d.sample_no,
       CASE WHEN g.kind = 'read' THEN 'R' ELSE 'I' END || g.n AS read_label,
       '@' || d.run_name || ':' || d.lane || ':' || g.tile || ':' || g.x || ':' || g.y || ' ' || g.n || ':N:0:'
           || coalesce(array_to_string(d.idx, '+'), '') || chr(10) || g.seq || chr(10) || '+' || chr(10)
           || g.qual || chr(10) AS record
FROM demux d
JOIN numbered g ON g.cluster_id = d.cluster_id AND g.qual IS NOT NULL
JOIN options o ON o.job_id = d.job_id
WHERE g.kind = 'read' OR o.index_reads
"""

UNKNOWN_BARCODE_FAMILIES = f"""
WITH RECURSIVE {DEMUX_CTE.replace("WITH RECURSIVE", "")},
nodes AS (
    SELECT run_name, coalesce(array_to_string(idx, '+'), '') AS barcode, count(*) AS clusters
    FROM demux WHERE sample_no = 0 GROUP BY ALL
),
links AS (
    SELECT a.run_name, a.barcode AS a, b.barcode AS b
    FROM nodes a JOIN nodes b ON a.run_name = b.run_name AND length(a.barcode) = length(b.barcode)
                            AND a.barcode <> b.barcode
    WHERE {_hamming("a.barcode", "b.barcode")} = 1
),
reach(run_name, a, b) AS (
    SELECT run_name, barcode, barcode FROM nodes
    UNION
    SELECT r.run_name, r.a, l.b FROM reach r JOIN links l ON l.run_name = r.run_name AND l.a = r.b
),
families AS (SELECT run_name, a AS barcode, min(b) AS family FROM reach GROUP BY run_name, a)
SELECT n.run_name, n.barcode, f.family, n.clusters,
       sum(n.clusters) OVER (PARTITION BY n.run_name, f.family) AS family_clusters
FROM nodes n JOIN families f USING (run_name, barcode)
"""

FIND_SWAPPED_SHEETS = f"""
WITH {SAMPLE_ROWS_CTE},
barcodes AS (SELECT DISTINCT job_id, value AS barcode FROM sample_cells WHERE name = 'index' AND value <> ''),
counted AS (
    SELECT c.cluster_id, c.run_name, r.job_id,
           substr(c.bases, 1 + coalesce(list_sum(r.read_cycles[1:list_position(r.index_read, true) - 1]), 0)::INTEGER,
                  r.read_cycles[list_position(r.index_read, true)]) AS idx
    FROM clusters c JOIN run_folders r USING (run_name)
    WHERE c.passed_filter IS NOT false AND r.read_cycles IS NOT NULL AND list_contains(r.index_read, true)
),
fits AS (
    SELECT c.run_name, c.job_id, b.job_id AS sheet, count(DISTINCT c.cluster_id) AS n
    FROM counted c JOIN barcodes b ON starts_with(c.idx, b.barcode) GROUP BY ALL
),
totals AS (SELECT run_name, job_id, count(*) AS clusters FROM counted GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY n DESC, sheet) AS place FROM fits WHERE sheet <> job_id
)
SELECT t.run_name, t.job_id, t.clusters, coalesce(o.n, 0) AS own_fit, b.sheet AS best_job_id, coalesce(b.n, 0) AS best_fit,
       coalesce(b.n, 0) > coalesce(o.n, 0) AND 2 * coalesce(b.n, 0) > t.clusters AS suspect
FROM totals t
LEFT JOIN fits o ON o.run_name = t.run_name AND o.sheet = t.job_id
LEFT JOIN ranked b ON b.run_name = t.run_name AND b.place = 1
"""

INDEX_CARRYOVER = f"""
WITH {DEMUX_CTE},
previous AS (
    SELECT r.run_name, arg_max(p.run_name, (p.started_at, p.run_name)) AS previous_run,
           arg_max(p.job_id, (p.started_at, p.run_name)) AS previous_job
    FROM run_folders r JOIN run_folders p ON p.instrument = r.instrument AND p.started_at < r.started_at
    GROUP BY r.run_name
),
judged AS (
    SELECT d.run_name, p.previous_run, EXISTS (
        SELECT 1 FROM dsamples s WHERE s.job_id = p.previous_job AND s.bc1 <> '' AND starts_with(coalesce(d.idx[1], ''), s.bc1)
            AND (s.bc2 = '' OR d.idx[2] IS NULL OR starts_with(d.idx[2], s.bc2))) AS carried
    FROM demux d JOIN previous p USING (run_name) WHERE d.sample_no = 0
)
SELECT run_name, previous_run, count(*) AS undetermined, count(*) FILTER (WHERE carried) AS carried,
       100.0 * count(*) FILTER (WHERE carried) / count(*) AS carried_pct
FROM judged GROUP BY run_name, previous_run
"""

TRIM_ADAPTERS = ADAPTER_CONTENT[: ADAPTER_CONTENT.index("SELECT r.job_id, r.run_name")].rstrip() + """,
named AS (
    SELECT r.*, g.cluster_id, g.qual,
           CASE WHEN r.ordinal = 1 THEN a.a1 WHEN coalesce(a.a2, '') <> '' THEN a.a2 ELSE a.a1 END AS adapter
    FROM (SELECT d.cluster_id, d.job_id, d.run_name, d.sample_no, g.read_no, g.seq,
                 row_number() OVER (PARTITION BY d.cluster_id ORDER BY g.read_no) AS ordinal
          FROM demux d JOIN segments g ON g.cluster_id = d.cluster_id AND g.kind = 'read') r
    JOIN segments g ON g.cluster_id = r.cluster_id AND g.read_no = r.read_no
    JOIN adapters a ON a.job_id = r.job_id AND coalesce(a.a1, '') <> ''
),
starts AS (
    SELECT *, list_min(list_filter(range(1, length(seq) + 1), lambda p:
        least(length(seq) - p + 1, length(adapter)) >= 3
        AND substr(seq, p::INTEGER, length(adapter)::INTEGER) = left(adapter, (length(seq) - p + 1)::INTEGER))) AS cut
    FROM named
)
SELECT cluster_id, job_id, run_name, sample_no, read_no::INTEGER AS read_no,
       CASE WHEN cut IS NULL THEN seq ELSE left(seq, (cut - 1)::INTEGER) END AS seq,
       CASE WHEN cut IS NULL THEN qual ELSE left(qual, (cut - 1)::INTEGER) END AS qual,
       coalesce(length(seq) - cut + 1, 0)::INTEGER AS trimmed
FROM starts
"""

CONVERT_SHEETLESS_RUNS = FASTQ_RECORDS[: FASTQ_RECORDS.index("SELECT d.cluster_id")].rstrip() + """,
runs_to_convert AS (
    SELECT r.job_id, r.run_name, j.output_dir FROM run_folders r JOIN job_requests j USING (job_id)
    WHERE j.source_kind = 'raw' AND r.job_id NOT IN (SELECT job_id FROM chosen WHERE file_id IS NOT NULL)
),
counts AS (
    SELECT d.run_name, 'R' || g.n AS read_label, count(*) AS reads, sum(length(g.seq)) AS bases
    FROM demux d JOIN numbered g ON g.cluster_id = d.cluster_id AND g.qual IS NOT NULL AND g.kind = 'read' GROUP BY ALL
)
SELECT r.job_id, r.run_name, c.read_label,
       r.output_dir || '/fastqFiles/' || r.run_name || '/Undetermined_S0_' || c.read_label || '_001.fastq.gz' AS path,
       coalesce(c.reads, 0) AS reads, coalesce(c.bases, 0)::BIGINT AS bases
FROM runs_to_convert r LEFT JOIN counts c USING (run_name)
"""

# Reads of a spot reach each other over equal reads at most 100 apart.
OPTICAL_DUPLICATES = f"""
WITH RECURSIVE {FIRST_READS_CTE},
placed AS (SELECT f.*, c.lane, c.tile, c.x, c.y FROM first_reads f JOIN clusters c USING (cluster_id) WHERE f.sequence IS NOT NULL),
near AS (
    SELECT a.cluster_id AS a, b.cluster_id AS b
    FROM placed a JOIN placed b USING (job_id, run_name, sample_no, lane, tile, sequence)
    WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 10000
),
reached AS (SELECT a, b FROM near UNION SELECT r.a, n.b FROM reached r JOIN near n ON n.a = r.b),
spots AS (SELECT a AS cluster_id, min(b) AS spot FROM reached GROUP BY a)
SELECT job_id, run_name, sample_no, count(*) AS reads, count(*) - count(DISTINCT sequence) AS duplicates,
       count(*) - count(DISTINCT spot) AS optical, 100.0 * (count(*) - count(DISTINCT spot)) / count(*) AS optical_pct
FROM placed JOIN spots USING (cluster_id) GROUP BY job_id, run_name, sample_no
"""

RECALIBRATE_QUALITIES = f"""
WITH {DEMUX_CTE},
index_segments AS (
    SELECT cluster_id, seq, qual, row_number() OVER (PARTITION BY cluster_id ORDER BY read_no) AS k FROM segments WHERE kind = 'index'
),
known AS (
    SELECT r.instrument, g.seq, g.qual, CASE g.k WHEN 1 THEN s.bc1 ELSE s.bc2 END AS barcode
    FROM demux d JOIN dsamples s USING (job_id, sample_no) JOIN index_segments g USING (cluster_id) JOIN run_folders r USING (run_name)
    WHERE g.k <= 2 AND g.qual IS NOT NULL
),
places AS (SELECT *, unnest(range(1, length(barcode) + 1))::INTEGER AS i FROM known),
errors AS (
    SELECT instrument, ascii(substr(qual, i, 1)) - 33 AS q, count(*) AS n, count(*) FILTER (substr(seq, i, 1) <> substr(barcode, i, 1)) AS k
    FROM places WHERE substr(seq, i, 1) IN ('A', 'C', 'G', 'T') GROUP BY ALL
),
rates AS (
    SELECT i.instrument, q, (coalesce(k, 0) + 100 * pow(10, -q / 10)) / (coalesce(n, 0) + 100) AS rate
    FROM (SELECT DISTINCT instrument, unnest(range(0, 42)) AS q FROM run_folders) i LEFT JOIN errors USING (instrument, q)
),
corrected AS (
    SELECT instrument, string_agg(chr((q + 33)::INTEGER), '' ORDER BY q) AS reported,
           string_agg(chr(greatest(2, least(41, round(-10 * log10(rate))))::INTEGER + 33), '' ORDER BY q) AS better
    FROM rates GROUP BY instrument
)
SELECT c.cluster_id, CASE WHEN x.better IS NULL THEN c.quals ELSE translate(c.quals, x.reported, x.better) END AS quals
FROM clusters c LEFT JOIN run_folders r USING (run_name) LEFT JOIN corrected x USING (instrument) WHERE c.quals IS NOT NULL
"""
