SELECT *, if(length(digits) = 10 AND len(list_distinct(string_split(digits, ''))) > 1, digits, NULL) AS phone_key
FROM (SELECT *, right(regexp_replace(mobile_number, '[^0-9]', '', 'g'), 10) AS digits FROM patient_registration)
