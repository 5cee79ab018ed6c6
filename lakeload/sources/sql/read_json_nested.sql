SELECT {{typed_id json_extract_string(object, 'customer_id')}} AS customer_id,
       CASE json_type(object, 'tags')
            WHEN 'ARRAY' THEN from_json(json_extract(object, 'tags'), '["VARCHAR"]') END AS tags,
       CASE json_type(object, 'loyalty') WHEN 'OBJECT' THEN
            from_json(json_extract(object, 'loyalty'), '{"tier": "VARCHAR", "points": "BIGINT"}')
       END AS loyalty
FROM {{json_objects}} WHERE object IS NOT NULL
