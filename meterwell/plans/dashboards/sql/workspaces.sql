SELECT resource_id AS workspace_id, name AS workspace_name,
    split_part(name, '.', 1) AS workspace, url
FROM resource_list
