-- with shop_facts
SELECT * FROM (
SELECT * FROM clv
)
