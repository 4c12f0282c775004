SELECT * EXCLUDE (root) FROM checked_edges WHERE root = 'Asylum'
