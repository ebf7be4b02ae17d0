SELECT id, title, updated_at FROM target_projects WHERE NOT coalesce(starts_with(id, 'TEST-'), false)
