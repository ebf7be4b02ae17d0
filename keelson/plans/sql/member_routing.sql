WITH m AS (SELECT DISTINCT source, member FROM project_records UNION SELECT DISTINCT source, member FROM org_records UNION SELECT DISTINCT source, member FROM topic_records UNION SELECT DISTINCT source, member FROM vocab_records UNION SELECT DISTINCT source, member FROM legal_records UNION SELECT DISTINCT source, member FROM link_records UNION SELECT DISTINCT source, member FROM json_members),
r AS (SELECT source, member, CASE WHEN member = 'project.json' THEN 'parent' WHEN member = 'project.csv' THEN 'parent' WHEN member = 'organization.json' THEN 'organizations' WHEN member = 'organization.csv' THEN 'organizations' WHEN member = 'topics.json' THEN 'topics' WHEN member = 'topics.csv' THEN 'topics' WHEN member = 'euroSciVoc.json' THEN 'vocabulary' WHEN member = 'euroSciVoc.csv' THEN 'vocabulary' WHEN member = 'legalBasis.json' THEN 'legal_basis' WHEN member = 'webLink.json' THEN 'links' WHEN member = 'webLinks.json' THEN 'links' WHEN member = 'webLink.csv' THEN 'links' WHEN member = 'policyPriorities.json' THEN 'ignored' WHEN member = 'webItem.json' THEN 'ignored' WHEN suffix(member, '.json') THEN 'side' WHEN suffix(member, '.csv') THEN 'ignored' ELSE 'not_read' END AS route FROM m)
SELECT source, member, route, source IN (SELECT source FROM r WHERE route = 'parent') AS has_parent FROM r
