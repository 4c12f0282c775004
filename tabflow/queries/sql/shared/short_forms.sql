-- The short text of every value that a node or an edge has.
SELECT value,
       if(value < 1000, value::VARCHAR,
          (tenths // 10)::VARCHAR || if(tenths % 10 = 0, '', '.' || tenths % 10)
              || if(value < 1000000, 'k', 'M')) AS value_text
FROM (
    SELECT value, if(value < 1000000, (value + 50) // 100, (value + 50000) // 100000) AS tenths
    FROM (SELECT value FROM sliced_edges UNION SELECT value FROM sliced_nodes)
)
