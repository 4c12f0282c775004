-- Every record of every fact file as a list of fields. The header is record 0.
WITH files AS (
    SELECT release_id, dataset,
           regexp_extract_all(
               regexp_replace(content, '^\x{FEFF}', '') || chr(10),
               '(?:"(?:[^"]|"")*"|[^,\n]*?)(?:,|\r?\n)'
           ) AS pieces
    FROM fact_files
), cut AS (
    SELECT release_id, dataset, unnest(pieces) AS piece, unnest(range(len(pieces))) AS place
    FROM files
), numbered AS (
    SELECT *, regexp_replace(piece, '(,|\r?\n)$', '') AS written,
           count(*) FILTER (suffix(piece, chr(10))) OVER (
               PARTITION BY release_id, dataset ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM cut
), gathered AS (
    SELECT release_id, dataset, line, list(written ORDER BY place) AS texts
    FROM numbered GROUP BY ALL
)
SELECT release_id, dataset,
       row_number() OVER (PARTITION BY release_id, dataset ORDER BY line) - 1 AS record_no,
       [if(regexp_full_match(text, '"([^"]|"")*"'), replace(text[2:-2], '""', '"'), text)
        FOR text IN texts] AS fields
FROM gathered
WHERE texts != ['']
