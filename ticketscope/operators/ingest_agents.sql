SELECT agent_id, regexp_replace(name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS name,
       array_to_string(list_transform(string_split(regexp_replace(team, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS team,
       array_to_string(list_transform(string_split(regexp_replace(location, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS location,
       CAST(try_strptime(hire_date, '%Y-%m-%d') AS DATE) AS hire_date
FROM agents
