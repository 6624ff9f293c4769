-- with landing_docs
SELECT file_name, entity, outcome, record_id FROM outcomes
