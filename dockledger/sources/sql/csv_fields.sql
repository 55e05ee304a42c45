-- Every line of the exports that isn't blank, with its fields and those of its file's header.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed, file_name ORDER BY line_no) - 1 AS record_no
    FROM (
        SELECT 'orders' AS feed, file_name, line_no, line FROM order_csv_lines
        UNION ALL
        SELECT 'deliveries', file_name, line_no, line FROM delivery_csv_lines
    )
    WHERE replace(line, ' ', '') <> ''
), split AS (
    SELECT feed, file_name, record_no,
        CASE WHEN regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)*') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM (SELECT *, if(record_no = 0 AND starts_with(line, chr(65279)), line[2:], line) || ',' AS text FROM numbered)
)
SELECT split.*, head.fields AS header, coalesce(len(split.fields) <= len(head.fields), false) AS well_formed
FROM split
JOIN split AS head USING (feed, file_name)
WHERE head.record_no = 0
