SELECT * EXCLUDE (trimmed) FROM programme_facts WHERE trimmed
