WITH files AS (
    SELECT file_id,
           list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM bar_files
), lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_seq FROM files
), split AS (
    SELECT file_id, row_seq,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
           ) AS cells
    FROM lines
)
SELECT file_id, body.row_seq::INT AS row_seq,
       body.cells[list_position(header.cells, 'date')] AS observation_date,
       body.cells[list_position(header.cells, 'open')] AS open_price,
       body.cells[list_position(header.cells, 'high')] AS high_price,
       body.cells[list_position(header.cells, 'low')] AS low_price,
       body.cells[list_position(header.cells, 'close')] AS close_price,
       body.cells[list_position(header.cells, 'volume')] AS volume
FROM split body JOIN split header USING (file_id)
WHERE header.row_seq = 0 AND body.row_seq > 0
