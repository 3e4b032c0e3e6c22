SELECT id, 'https://repo.test/handle/99901/' || id AS item_url
FROM thesis
WHERE NOT EXISTS (SELECT 1 FROM thesis_metadata WHERE thesis_id = id)
ORDER BY id NULLS LAST
