-- For each level, the levels that supply its values; the least rank is the strongest.
SELECT * FROM (VALUES
    (6, 6, 1, 'treatment_plan'), (6, 5, 2, 'treatment_client'), (6, 2, 3, 'plan'),
    (6, 1, 4, 'client'),
    (5, 5, 1, 'treatment_client'), (5, 1, 2, 'client'),
    (2, 2, 1, 'plan'), (2, 1, 2, 'client'),
    (1, 1, 1, 'client')
) AS chains (entity_type, supplier, rank, supplier_name)
