-- Distinct responses; `doc` is null unless the status is 200 and the body is JSON.
SELECT DISTINCT *, if(http_status = 200, try_cast(body AS JSON), NULL) AS doc
FROM api_responses
