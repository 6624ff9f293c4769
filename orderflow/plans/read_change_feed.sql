-- with change_rows
SELECT * FROM (
SELECT * FROM feed
)
