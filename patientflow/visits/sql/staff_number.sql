SELECT if(regexp_full_match(assigned_to, ' *[+-]?[0-9]+ *'), try_cast(assigned_to AS BIGINT), NULL)
