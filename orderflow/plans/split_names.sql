SELECT signup_id, full_name,
       CASE WHEN full_name IS NULL THEN '' WHEN contains(t[1], '.') THEN t[1] ELSE '' END AS salulation,
       CASE WHEN full_name IS NULL THEN '' WHEN contains(t[1], '.') THEN t[2] ELSE t[1] END AS first_name,
       CASE WHEN full_name IS NULL THEN '' WHEN contains(t[1], '.') THEN t[3] ELSE t[2] END AS last_name
FROM (SELECT *, string_split(full_name, ' ') AS t FROM signups)
