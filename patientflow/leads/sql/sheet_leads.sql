SELECT *, right(regexp_replace(lead_phone, '[^0-9]', '', 'g'), 10) AS digits,
    if(length(digits) = 10 AND len(list_distinct(string_split(digits, ''))) > 1, digits, NULL) AS phone_key
FROM ({{trimmed_sheet}})
WHERE lead_id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY lead_id)
