SELECT * EXCLUDE (change_id, change_type, changed_at, landed_at), change_id, changed_at
FROM {{deciding_changes}} WHERE change_type <> 'delete'
