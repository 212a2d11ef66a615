SELECT * EXCLUDE (times) REPLACE (times[1] AS lead_created_at, times[2] AS nextcallback_at, times[3] AS last_updated)
FROM (
    SELECT *, [
        if(strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text, try_cast(text AS TIMESTAMP), NULL)
        FOR text IN [lead_created_at, nextcallback_at, last_updated]
    ] AS times
    FROM ({{sightings}})
)
