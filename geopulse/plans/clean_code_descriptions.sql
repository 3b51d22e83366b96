-- Descriptions lower-cased, reduced to a-z and white space, spaces collapsed and trimmed.
SELECT code, trim(regexp_replace(regexp_replace(lower(description), '[^a-z\s]', '', 'g'), '\s+', ' ', 'g')) AS clean
FROM event_codes
