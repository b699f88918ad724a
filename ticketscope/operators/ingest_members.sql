SELECT DISTINCT member_id,
       CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
       CASE WHEN g IN ('f', 'female') THEN 'Female' WHEN g IN ('m', 'male') THEN 'Male'
            WHEN g = 'non-binary' THEN 'Non-binary' END AS gender,
       upper(regexp_replace(state, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS state,
       CAST(coalesce(try_strptime(join_date, '%Y-%m-%d'), try_strptime(join_date, '%m/%d/%Y')) AS DATE) AS join_date
FROM (SELECT *, lower(regexp_replace(gender, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS g FROM members) m
