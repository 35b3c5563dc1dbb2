WITH footer AS (
    SELECT [
        repeat('-', 110),
        'CONTROL REPORT FOR SYNC RUN',
        'JOB RUN: ' || (SELECT max(run_no) FROM runs WHERE run_mode = 'U'),
        'Processed: ' || processed,
        'Errors: ' || errors,
        'SYNC Started at: 15-Jan-2024 01:04:05 PM',
        'SYNC Ended at: 15-Jan-2024 01:04:17 PM'
    ] AS pieces
    FROM totals
), entries AS (
    SELECT 1 AS section, line_no, string_split(line, chr(10)) AS pieces FROM detail_lines
    UNION ALL SELECT 2, line_no, string_split(line, chr(10)) FROM error_lines
    UNION ALL SELECT 3, 1, pieces FROM footer
)
SELECT row_number() OVER (ORDER BY section, entry, piece_no) AS line_no, rtrim(piece, ' ') AS line
FROM (SELECT section, line_no AS entry, generate_subscripts(pieces, 1) AS piece_no,
             unnest(pieces) AS piece
      FROM entries)
