SELECT * EXCLUDE (first_link, slice_id) FROM sliced_edges
