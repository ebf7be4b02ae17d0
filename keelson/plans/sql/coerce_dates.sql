WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w) SELECT rec_no, (CASE WHEN regexp_full_match(trim(startDate, ws.w), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?') AND (regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) = '' OR (CAST(regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) AS INT) <= 23 AND CAST(regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 4) AS INT) <= 59 AND (regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) = '' OR CAST(regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) AS INT) <= 59))) THEN TRY_CAST(regexp_extract(trim(startDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 1) AS DATE) END) AS startdate, (CASE WHEN regexp_full_match(trim(endDate, ws.w), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?') AND (regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) = '' OR (CAST(regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) AS INT) <= 23 AND CAST(regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 4) AS INT) <= 59 AND (regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) = '' OR CAST(regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) AS INT) <= 59))) THEN TRY_CAST(regexp_extract(trim(endDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 1) AS DATE) END) AS enddate, (CASE WHEN regexp_full_match(trim(contentUpdateDate, ws.w), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?') AND (regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) = '' OR (CAST(regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 3) AS INT) <= 23 AND CAST(regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 4) AS INT) <= 59 AND (regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) = '' OR CAST(regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 6) AS INT) <= 59))) THEN TRY_CAST(regexp_extract(trim(contentUpdateDate, ws.w), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?$', 1) AS DATE) END) AS contentupdatedate FROM project_records, ws
