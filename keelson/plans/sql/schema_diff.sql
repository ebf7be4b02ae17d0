WITH e AS (SELECT unnest(['id', 'acronym', 'status', 'title', 'objective', 'startdate', 'enddate', 'frameworkprogramme', 'legalbasis', 'mastercall', 'subcall', 'fundingscheme', 'ecmaxcontribution', 'totalcost', 'org_names', 'roles', 'org_countries', 'org_country_names', 'organization_urls', 'contact_forms', 'cities', 'topics_codes', 'topics_desc', 'euroscivoc_labels', 'euroscivoc_codes', 'project_urls', 'contentupdatedate', 'rcn', 'grantdoi', 'programmesource']) AS column_name),
a AS (SELECT column_name AS actual FROM (DESCRIBE target_projects)),
r AS (SELECT column_name, CASE WHEN lower(column_name) IN (SELECT lower(actual) FROM a) THEN 'present' ELSE 'missing' END AS status FROM e
  UNION ALL SELECT actual, 'extra' FROM a WHERE lower(actual) NOT IN (SELECT lower(column_name) FROM e) AND lower(actual) NOT IN ('created_at', 'updated_at'))
SELECT column_name, status, (SELECT count_if(status = 'missing') = 0 FROM r) AS passed FROM r
