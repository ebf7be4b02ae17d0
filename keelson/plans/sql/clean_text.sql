WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w) SELECT rec_no, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(title, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(title, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(title, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS title, (CASE WHEN length(replace(replace(nullif(replace(nullif(trim(objective, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ')) > 10000 THEN substring(replace(replace(nullif(replace(nullif(trim(objective, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' '), 1, 9997) || '...' ELSE replace(replace(nullif(replace(nullif(trim(objective, ws.w), ''), chr(0), ''), ''), chr(13), ' '), chr(10), ' ') END) AS objective FROM project_records, ws
