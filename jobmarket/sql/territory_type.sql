-- Territory type of each statistics request.
SELECT batch_id, dept_query,
       CASE WHEN regexp_full_match(dept_query, '[0-9]{2}') THEN 'DEP' ELSE 'REG' END AS type_territoire
FROM stat_responses
