SELECT patient_id, name_ok, visits_ok, lapses_ok, enrolments_ok, category_type FROM ({{screened_patients}})
