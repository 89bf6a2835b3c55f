-- uses: manifest
SELECT file_id, feature, (http_status = 200) IS TRUE AS available
FROM manifest LEFT JOIN remote_objects USING (path)
WHERE object_group = 'movement_v4'
