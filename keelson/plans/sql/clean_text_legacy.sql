SELECT rec_no, nullif(CASE WHEN length(regexp_replace(replace(title, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g')) > 50000 THEN substring(regexp_replace(replace(title, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), 1, 50000) || '...' ELSE regexp_replace(replace(title, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g') END, '') AS title, nullif(CASE WHEN length(regexp_replace(replace(objective, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g')) > 50000 THEN substring(regexp_replace(replace(objective, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), 1, 50000) || '...' ELSE regexp_replace(replace(objective, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g') END, '') AS objective FROM project_records
