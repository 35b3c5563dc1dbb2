SELECT 3 AS section, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (
    SELECT [
        'SYNC Total Time Consumed in seconds:      12',
        'SYNC Started at:                          15-Jan-2024 01:04:05 PM',
        'SYNC Finished at:                         15-Jan-2024 01:04:17 PM',
        'SYNC Total Records Inserted:              ' || inserted,
        'SYNC Total Records Deleted:               ' || deleted,
        'SYNC Total Records w Error/Not Processed: ' || errors,
        repeat('-', 110),
        'CONTROL REPORT FOR SYNC RUN',
        'JOB RUN: 1001',
        'Processed: ' || processed,
        'Errors: ' || errors,
        'SYNC Started at: 15-Jan-2024 01:04:05 PM',
        'SYNC Ended at: 15-Jan-2024 01:04:17 PM'
    ] AS lines
    FROM totals
)
