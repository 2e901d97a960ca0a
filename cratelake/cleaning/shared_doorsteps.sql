-- The normalised doorsteps that have several address ids.
WITH normalised AS (
    SELECT address_id, client_id,
        regexp_replace(trim(lower(nfc_normalize(postcode)), ' '), ' +', ' ', 'g') AS postcode,
        regexp_replace(trim(lower(nfc_normalize(road)), ' '), ' +', ' ', 'g') AS road,
        regexp_replace(trim(lower(nfc_normalize(house_number)), ' '), ' +', ' ', 'g')
            AS house_number
    FROM raw_addresses
)
SELECT postcode, road, house_number, count(DISTINCT address_id) AS address_count,
       count(DISTINCT client_id) AS client_count, min(address_id) AS first_address_id
FROM normalised
WHERE postcode <> '' AND road <> '' AND house_number <> '' AND address_id <> ''
GROUP BY ALL
HAVING address_count >= 2
