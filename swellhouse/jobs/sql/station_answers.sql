-- uses: json_responses
SELECT *
FROM json_responses
WHERE feed = 'stations' AND json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
    AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$[*].id') || json_type(doc, '$[*].name'))
    AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$[*].distance'))
