SELECT id, org_country_names, contentupdatedate, updated_at FROM target_projects
