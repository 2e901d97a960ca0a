-- House numbers and positions as numbers, or null where the text is none.
SELECT address_id,
       CASE WHEN regexp_full_match(house_number, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(house_number AS INT) END AS house_number,
       TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon
FROM raw_addresses
