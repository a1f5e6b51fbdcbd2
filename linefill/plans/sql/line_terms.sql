-- Each contract with its line's published name and id.
SELECT * REPLACE (
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(pipeline_name, ' ')], ' ')
        AS pipeline_name,
    coalesce(pipeline_id, lower(pipeline_name)) AS pipeline_id)
FROM feed_contracts
