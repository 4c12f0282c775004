-- The branch colours by rank, which start over after the tenth.
SELECT unnest(range(10)) AS slot,
       unnest(['#e74c3c', '#3498db', '#2ecc71', '#f39c12', '#9b59b6',
               '#1abc9c', '#e67e22', '#34495e', '#e91e63', '#00bcd4']) AS colour
