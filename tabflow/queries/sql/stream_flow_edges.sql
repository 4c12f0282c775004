SELECT * EXCLUDE (root) FROM graph_edges WHERE root = 'PR'
