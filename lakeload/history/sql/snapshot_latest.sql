SELECT * FROM {{snapshot true}}
