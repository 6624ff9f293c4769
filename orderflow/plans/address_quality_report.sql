-- with shop_facts
SELECT state, count(*) AS customers,
       count(*) FILTER (WHERE street_number IS NULL OR street_number = '9999999999') AS no_street_number,
       count(*) FILTER (WHERE postcode IS NULL OR postcode = '') AS empty_postcode,
       count(*) FILTER (WHERE list_has_any(string_split(full_address, ' '), ['APO', 'FPO', 'DPO'])) AS military,
       coalesce(state IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC'), false) AS accepted_state
FROM stg_c GROUP BY state
