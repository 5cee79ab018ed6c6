-- Each committed version, with every load_version that its snapshot holds.
SELECT head.load_version AS version, part.load_version
FROM load_audit AS head
JOIN load_audit AS part ON part.load_version <= head.load_version
WHERE NOT EXISTS (
    FROM load_audit AS later
    WHERE later.load_mode = 'overwrite'
      AND later.load_version > part.load_version AND later.load_version <= head.load_version)
