-- uses: audited_entities
SELECT client_id, level AS entity_type, count(*) AS entities,
    count(*) FILTER (incentive_type = 1) AS cto_count,
    count(*) FILTER (incentive_type = 2) AS static_count,
    count(*) FILTER (incentive_type = 3) AS dynamic_count,
    count(*) FILTER (incentive_type = 0) AS inconsistent_count,
    inconsistent_count / entities AS inconsistent_share
FROM (SELECT client_id, incentive_type, unnest([entity_type, 0]) AS level FROM audited_entities)
GROUP BY client_id, level
