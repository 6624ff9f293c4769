WITH accepted(code) AS (
    SELECT unnest(string_split('AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC', ' '))
),
stg AS (SELECT upper(trim(state, ' ')) AS state FROM raw_customer WHERE id IS NOT NULL AND (state IS NULL OR length(state) <= 2))
SELECT 'raw_customer' AS relation, state, count(*) AS occurrences FROM raw_customer
WHERE state IS NOT NULL AND state NOT IN (SELECT code FROM accepted) GROUP BY state
UNION ALL
SELECT 'stg_customer', state, count(*) FROM stg
WHERE state IS NOT NULL AND state NOT IN (SELECT code FROM accepted) GROUP BY state
