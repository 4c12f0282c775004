WITH judged AS (
    SELECT *, NOT (surplus > 0 OR bad_year OR bad_month OR bad_flag) AS recovered,
           if(recovered, fact, NULL) AS saved
    FROM file_records
    WHERE reason IS NOT NULL
)
SELECT release_id, dataset, record_no, reason, recovered, saved.*,
       if(recovered, coalesce(amount, 0), NULL)::DOUBLE AS value
FROM judged
