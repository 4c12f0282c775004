SELECT release_id, root, province_territory, year, label, inflow, outflow,
       inflow - outflow AS stopped, if(inflow > 0, 100 * stopped / inflow, NULL) AS stopped_pct
FROM sliced_nodes
WHERE inflow != outflow
