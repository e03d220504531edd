SELECT * FROM dw_fact JOIN dw_date USING (date_id) WHERE full_date <> DATE '2000-01-01'
