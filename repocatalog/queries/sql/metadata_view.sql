SELECT record.*,
       (SELECT list(name ORDER BY sort_order, id) FROM thesis_people JOIN people ON person_id = id
        WHERE thesis_id = record.thesis_id AND role = 'author') AS authors,
       (SELECT list(name ORDER BY sort_order, id) FROM thesis_people JOIN people ON person_id = id
        WHERE thesis_id = record.thesis_id AND role = 'advisor') AS advisors,
       (SELECT list(keyword ORDER BY sort_order, id) FROM thesis_keywords JOIN keywords ON keyword_id = id
        WHERE thesis_id = record.thesis_id) AS keywords
FROM thesis_metadata AS record
