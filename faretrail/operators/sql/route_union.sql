SELECT origin_id, destination_id, min(rule_no) AS rule_no
FROM (FROM {{route_pairs}} UNION ALL FROM {{route_fanout}})
GROUP BY ALL
