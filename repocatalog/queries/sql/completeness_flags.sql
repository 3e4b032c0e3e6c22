SELECT thesis_id, COLUMNS('^(title_..|abstract_..|sponsor|pdf_url)$') IS NOT NULL AS "has_\1"
FROM thesis_metadata
ORDER BY thesis_id
