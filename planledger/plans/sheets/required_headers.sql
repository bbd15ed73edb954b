-- The sixteen columns that a sheet must have.
SELECT required_name, lower(required_name) AS column_key
FROM (VALUES
    ('Hierarchy'), ('Client Name'), ('Plan Name'), ('Treatment Category'), ('Treatment Code'),
    ('Treatment Name'), ('DI Savings'), ('DI Max Incentive'), ('DI Min Incentive'),
    ('Static Tier 1'), ('Static Tier 2'), ('Static Tier 3'), ('Incentive Type'), ('Modify Type'),
    ('Ticket'), ('Note')
) AS headers (required_name)
