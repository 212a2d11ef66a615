WITH named AS (
    SELECT patient_id, phone_key,
        string_split(regexp_replace(trim(lower(patient_name), ' '), ' +', ' ', 'g'), '') AS name
    FROM ({{patient_phones}})
    WHERE trim(patient_name, ' ') <> ''
),
pairs AS (
    SELECT a.patient_id, b.patient_id AS earlier, a.name AS one, b.name AS other,
        list_distinct(a.name || b.name) AS letters
    FROM named a JOIN named b ON a.phone_key = b.phone_key AND b.patient_id < a.patient_id
),
-- DuckDB counts edits of bytes, so each of a pair's letters is first replaced by a one-byte character.
compared AS (
    SELECT patient_id, earlier, levenshtein(
        array_to_string([chr(list_position(letters, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(letters, letter)) FOR letter IN other], '')
    )::INT AS edits
    FROM pairs
)
SELECT patient_id, first(earlier ORDER BY edits, earlier) AS duplicate_of, min(edits) AS name_edits,
    count(*) AS earlier_matches
FROM compared
WHERE edits <= 2
GROUP BY patient_id
