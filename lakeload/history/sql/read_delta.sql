SELECT * EXCLUDE (load_version) FROM {{snapshot true}}
