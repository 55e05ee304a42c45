-- DuckDB counts edits in bytes, so each code point beyond ASCII is first replaced by one byte.
SELECT *, (
    SELECT known.standard_status
    FROM (
        SELECT *, levenshtein(regexp_replace(seen.label, '[^\x00-\x7f]', '?', 'g'), label) AS edits
        FROM {status_vocabulary}
    ) AS known
    WHERE seen.standard_status = 'UNKNOWN' AND known.feed = seen.feed AND edits <= 2
    ORDER BY edits, known.label
    LIMIT 1
) AS suggested_status
FROM (
    SELECT feed, label, standard_status, count(*) AS row_count, count(DISTINCT spelling) AS spellings
    FROM {status_labels}
    GROUP BY ALL
) AS seen
