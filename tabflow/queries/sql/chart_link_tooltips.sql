SELECT * EXCLUDE (colour, value_text),
       source || ' → ' || target || chr(10) || 'Value: ' || value_text AS tooltip
FROM render_chart_links
