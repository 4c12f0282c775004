SELECT release_id, dataset, fact.*, amount::BIGINT AS value FROM file_records WHERE reason IS NULL
