SELECT * FROM {{snapshot load_version <= 18}}
