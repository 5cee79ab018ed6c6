SELECT * FROM {{snapshot load_ts <= TIMESTAMP '2026-02-24 00:00:00'}}
