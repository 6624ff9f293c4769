-- with landing_docs
SELECT file_name, entity, status AS reason, text AS body FROM checked
WHERE status IN ('not_one_object', 'missing_id', 'bad_type')
