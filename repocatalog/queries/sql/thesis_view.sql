SELECT *, 'https://repo.test/handle/99901/' || id AS item_url FROM thesis
