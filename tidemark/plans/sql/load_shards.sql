WITH paths AS (SELECT DISTINCT filepath, regexp_extract(filepath, '[^/]*$') AS name FROM bulk_lines),
tables(t) AS (VALUES ('call_center'), ('catalog_page'), ('catalog_returns'), ('catalog_sales'), ('customer_address'),
    ('customer_demographics'), ('customer'), ('date_dim'), ('household_demographics'), ('income_band'), ('inventory'),
    ('item'), ('promotion'), ('reason'), ('ship_mode'), ('store_returns'), ('store_sales'), ('store'), ('time_dim'),
    ('warehouse'), ('web_page'), ('web_returns'), ('web_sales'), ('web_site'), ('s_call_center'), ('s_purchase'),
    ('s_purchase_lineitem'))
SELECT filepath, t AS "table" FROM paths JOIN tables
  ON starts_with(name, t || '.dat') OR regexp_matches(name, '^' || t || '_[0-9]')
