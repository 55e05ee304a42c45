-- The well-formed records of the exports, with null tokens turned into nulls.
SELECT feed, file_name, record_no, header, [
    if(list_contains(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
                      '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], field), NULL, field)
    FOR field IN fields
] AS fields
FROM {csv_fields}
WHERE record_no > 0 AND well_formed
