SELECT resource_id AS cluster_id, name AS cluster_name FROM resource_list
