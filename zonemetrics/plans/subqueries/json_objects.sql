-- The enclosing statement's table "messages", with the payloads that are JSON objects as "body".
SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS body
FROM messages
