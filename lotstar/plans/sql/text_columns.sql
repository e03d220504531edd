-- Each text column's placeholder for a blank, and its greatest length in the star.
SELECT * FROM (VALUES
    ('batch_number', 'B-UNKNOWN', 80),
    ('shift', 'A', 20),
    ('line_number', 'L1', 50),
    ('plant_name', 'Unknown Plant', 255),
    ('city', 'Unknown City', 100),
    ('country', 'Unknown Country', 100),
    ('region', 'Unknown Region', 100),
    ('continent', 'Unknown Continent', 100),
    ('sku_code', 'UNKNOWN_SKU', 50),
    ('product_name', 'Unknown Product', 255),
    ('product_line', 'Unknown Line', 100),
    ('category', 'Unknown Category', 100),
    ('packaging_type', 'Unknown Packaging', 100)
) AS declared (column_name, placeholder, max_allowed)
