SELECT project_id, project_name, station_id, sn, path, file_name
FROM chains
